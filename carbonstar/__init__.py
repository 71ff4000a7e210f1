"""carbonstar: corporate carbon accounting on Spark.

Reports over a star schema of emission facts (business trips and IT equipment
purchases) with employee, trip, equipment and calendar dimensions. Every report
is a function that takes a typed :class:`~carbonstar.sources.star.Star` and
returns a lazy DataFrame built from built-in Spark expressions.
"""

from carbonstar.sources.star import RawStar, Star, load_star, read_raw_star

__all__ = ["RawStar", "Star", "load_star", "read_raw_star"]
