"""License notices in whole texts, by an exact set-similarity join.

A text's words are cut into overlapping blocks, for each notice into blocks of
about its own length. A block carries a notice when it holds at least ``SHARE`` of
the notice's distinct words; of notices with up to ``FEW`` words it must hold all,
as ordinary sentences have most of them too. The words of all notices
are ordered by how many documents of the corpus hold them, rarest first. A block
can only reach the share if it holds one of a notice's first few words (prefix
filter), has enough words itself (length filter), and if enough words are left
after the first one they share (positional filter). Only pairs that pass are
compared in full. Every block of every text takes part, and no pair that reaches
the share is missed.

Besides, known phrases are found wherever their words stand next to each other.

A-Z count as a-z; words are runs of letters, digits and characters beyond ASCII.
Null texts have no words. Repeated rows are scanned each, and an empty table gives an
empty result. Only DataFrame functions are used; the notices are a
parameter, so their words are few whatever the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.llm.texts import keep

SHARE, FEW = 0.8, 16

#: Phrases and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Common license notices and the passages of license texts, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "released into the public domain": "public-domain",
    "released to the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-2.0",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied see the license for the specific language governing permissions and limitations under the license": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "the software is provided as is without warranty of any kind express or implied": "mit",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties": "bsd",
    "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption": "bsd",
    "however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage": "bsd",
    "it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details": "gpl",
    "you should have received a copy of the gnu general public license along with this program if not see http www gnu org licenses": "gpl",
    "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0": "mpl",
    "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means": "public-domain",
}


def words_of(text: Column) -> Column:
    # lower() also changes letters beyond ASCII, but none of them into a word of a phrase or notice, nor into a separator.
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))


def _places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand consecutively, counted from 0."""
    parts = phrase.split()
    held = F.size(words) >= len(parts)
    for part in parts:
        held = held & F.array_contains(words, part)

    def starts(i: Column) -> Column:
        same = words[i] == parts[0]
        for k, part in enumerate(parts[1:], 1):
            same = same & (words[i + k] == part)
        return same

    return F.when(held, F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), starts)).otherwise(F.array().cast("array<int>"))


def _block_size(n_words: int) -> int:
    """The least power of two for which a notice lies whole in a block, when blocks start every half of it."""
    return 1 << max(1, math.ceil(math.log2(max(1, n_words - 1))) + 1)


def _ordered_notices(words: DataFrame, notices: Mapping[str, str]) -> list[tuple[str, int, list[str]]]:
    """Each notice's label, block size and distinct words, those in the fewest documents first."""
    known = sorted({w for n in notices for w in n.split()})
    held = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word"))
    count = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # a row for each word of the notices
    return [(label, _block_size(len(n.split())), sorted(set(n.split()), key=lambda w: (count.get(w, 0), w))) for n, label in notices.items()]


def scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_base (phrase places), first_word, last_word, base_labels, labels and score.

    The score is the largest share of a notice's words found in a block, 1 for a
    phrase, 0 without any label.
    """
    words = docs.select(docs[id].alias("id"), words_of(docs[text]).alias("words"))
    needed = lambda n: n if n <= FEW else math.ceil(SHARE * n - 1e-9)
    table = [(label, size, tokens, needed(len(tokens))) for label, size, tokens in _ordered_notices(words, notices)]
    rows = [(w, size, label, tokens, need, i) for label, size, tokens, need in table for i, w in enumerate(tokens[: len(tokens) - need + 1])]
    firsts = {size: F.array(*map(F.lit, sorted({r[0] for r in rows if r[1] == size}))) for size in sorted({r[1] for r in rows})}

    def blocks(size: int) -> Column:
        """Blocks of ``size`` words that hold one of the first words of a notice compared with them."""
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size // 2), F.lit(size // 2))
        held = F.filter(F.transform(starts, lambda i: F.array_distinct(F.slice("words", i, size))), lambda b: F.arrays_overlap(b, firsts[size]))
        return F.when(F.arrays_overlap("words", firsts[size]), held)

    places = {phrase: _places(F.col("words"), phrase) for phrase in phrases}
    found = words.select(
        "id",
        F.monotonically_increasing_id().alias("row"),
        F.size("words").cast("long").alias("n_words"),
        *[p.alias(f"p{i}") for i, p in enumerate(places.values())],
        *[blocks(size).alias(f"b{size}") for size in firsts],
    )
    found = keep(found)

    spark = docs.sparkSession
    starts = spark.createDataFrame(rows, "word string, size int, label string, tokens array<string>, need int, position int")
    by_size = F.array(*[F.struct(F.lit(size).alias("size"), F.col(f"b{size}").alias("blocks"), first.alias("first")) for size, first in firsts.items()])
    block = found.select("row", F.inline(by_size)).select("row", "size", "first", F.explode("blocks").alias("block"))
    pairs = block.select("row", "size", "block", F.explode(F.array_intersect("block", "first")).alias("word")).join(F.broadcast(starts), ["word", "size"])
    pairs = pairs.where((F.size("block") >= F.col("need")) & (F.size("tokens") - F.col("position") >= F.col("need")))
    share = F.size(F.array_intersect("block", "tokens")) / F.size("tokens")
    pairs = pairs.withColumn("share", share).where(F.size(F.array_intersect("block", "tokens")) >= F.col("need"))
    labelled = pairs.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))

    all_places = F.concat(*[F.col(f"p{i}") for i in range(len(places))])
    named = [F.when(F.size(f"p{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values())]
    base = F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return found.join(labelled, "row", "left").select(
        "id",
        "n_words",
        F.size(all_places).cast("long").alias("n_base"),
        F.array_min(all_places).cast("long").alias("first_word"),
        F.array_max(all_places).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
