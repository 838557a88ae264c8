"""DataFrame-to-DataFrame operators: cohort, stay activity, code measures, ordering, data quality."""

from wardstats.operators import activity, coding, cohort, ordering, quality

__all__ = ["activity", "coding", "cohort", "ordering", "quality"]
