"""The raw and typed star schema.

The raw tables arrive as the source systems wrote them. They are read by
column name (any column order, extra columns ignored). The typed star parses
the measure and both date columns with expressions that give null, never an
error, on bad values. It changes no other value: nothing is trimmed,
re-cased or deduplicated, because several reports count dirty variants as
groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import parse_day, parse_iso_date, parse_kg

# Raw column names of each table, in the order the reports use.
RAW_COLUMNS = {
    "emission_fact": ("emission_id", "person_id", "date_id", "kind", "amount_kg", "recorded_at"),
    "personnel": ("person_id", "office", "job", "birth_date"),
    "mission": ("mission_id", "mission_type", "destination", "transport", "distance_km", "purpose"),
    "materiel": ("equipment_id", "equipment_type", "model"),
    "calendar": ("date_id", "emission_date"),
}

# Types of the raw columns; used when the source is text (CSV).
RAW_TYPES = {
    "emission_id": "bigint",
    "person_id": "bigint",
    "date_id": "bigint",
    "mission_id": "bigint",
    "equipment_id": "bigint",
    "distance_km": "double",
    "recorded_at": "timestamp",
}

TABLES = tuple(RAW_COLUMNS)


def raw_schema(name: str) -> str:
    """DDL schema of a raw table: keys, distances and timestamps typed, the rest text."""
    return ", ".join(f"{c} {RAW_TYPES.get(c, 'string')}" for c in RAW_COLUMNS[name])


class RawStar:
    """The five raw tables, columns selected by name.

    Each table is read on first use, so a report that needs two tables does
    not list or plan the other three.
    """

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    emission_fact = property(lambda self: self.table("emission_fact"))
    personnel = property(lambda self: self.table("personnel"))
    mission = property(lambda self: self.table("mission"))
    materiel = property(lambda self: self.table("materiel"))
    calendar = property(lambda self: self.table("calendar"))


def type_fact(raw_fact: DataFrame) -> DataFrame:
    return raw_fact.select(
        "emission_id",
        "person_id",
        "date_id",
        "kind",
        parse_kg("amount_kg").alias("kg_co2e"),
        "recorded_at",
    )


def _type_personnel(df: DataFrame) -> DataFrame:
    return df.select("person_id", "office", "job", parse_iso_date("birth_date").alias("birth_date"))


def _type_calendar(df: DataFrame) -> DataFrame:
    return df.select("date_id", parse_day("emission_date").alias("emission_date"))


# How each typed table is made from its raw table.
TYPING: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "fact": ("emission_fact", type_fact),
    "personnel": ("personnel", _type_personnel),
    "mission": ("mission", lambda df: df),
    "materiel": ("materiel", lambda df: df),
    "calendar": ("calendar", _type_calendar),
}


class Star:
    """The typed star, each table typed on first use.

    fact:      emission_id, person_id, date_id, kind, kg_co2e decimal(18,6), recorded_at
    personnel: person_id, office, job, birth_date date
    mission:   mission_id, mission_type, destination, transport, distance_km, purpose
    materiel:  equipment_id, equipment_type, model
    calendar:  date_id, emission_date date
    raw:       the untyped tables, for the data-quality reports

    With cache=True each typed table is kept in Spark's columnar cache once
    it is used, so later reports do not re-parse the measure.
    """

    def __init__(self, raw: RawStar, cache: bool = False):
        self.raw = raw
        self._cache = cache
        self._typed: dict[str, DataFrame] = {}

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def table(self, name: str) -> DataFrame:
        if name not in self._typed:
            source, typing = TYPING[name]
            df = typing(self.raw.table(source))
            self._typed[name] = df.cache() if self._cache else df
        return self._typed[name]

    fact = property(lambda self: self.table("fact"))
    personnel = property(lambda self: self.table("personnel"))
    mission = property(lambda self: self.table("mission"))
    materiel = property(lambda self: self.table("materiel"))
    calendar = property(lambda self: self.table("calendar"))


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def select_raw(df: DataFrame, name: str, typed_keys: bool) -> DataFrame:
    """Bind a table's columns by name; cast text keys when the source is text."""
    cols = []
    for c in RAW_COLUMNS[name]:
        if typed_keys and c in RAW_TYPES:
            cols.append(F.col(c).try_cast(RAW_TYPES[c]).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def read_raw_star(
    spark: SparkSession, root: str, fmt: str = "parquet", refresh: bool = False
) -> RawStar:
    """The five raw tables under `root` (`<root>/<table>.<fmt>`), read on first use.

    fmt is 'parquet' or 'csv' (';'-separated UTF-8 with a header, every column
    text; keys and timestamps are then cast by name). With refresh=True any
    cached data for these paths is invalidated first, so a reload reflects
    the files as they are now.
    """
    from carbonstar.sources.csv import read_text_table

    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    if refresh:
        for name in TABLES:
            spark.catalog.refreshByPath(table_path(root, name, fmt))

    def read(name: str) -> DataFrame:
        path = table_path(root, name, fmt)
        if fmt == "csv":
            return select_raw(read_text_table(spark, path), name, typed_keys=True)
        # A declared schema is bound to Parquet columns by name; it spares
        # the footer reads of schema inference on every load.
        return select_raw(spark.read.schema(raw_schema(name)).parquet(path), name, typed_keys=False)

    return RawStar(spark, read)


def type_star(raw: RawStar, cache: bool = False) -> Star:
    """Type the measure and both date columns; keep every row and value."""
    return Star(raw, cache=cache)


def load_star(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    cache: bool = False,
    refresh: bool = False,
) -> Star:
    """Read and type the star under `root`.

    cache=True keeps the typed tables in Spark's columnar cache (typed once,
    so cached reads do not re-parse the measure); refresh=True drops cached
    data for the source paths before reading.
    """
    return type_star(read_raw_star(spark, root, fmt=fmt, refresh=refresh), cache=cache)


def publish_views(star: Star, prefix: str = "") -> None:
    """Publish the typed tables as temporary views named after the tables."""
    star.fact.createOrReplaceTempView(f"{prefix}emission_fact")
    star.personnel.createOrReplaceTempView(f"{prefix}personnel")
    star.mission.createOrReplaceTempView(f"{prefix}mission")
    star.materiel.createOrReplaceTempView(f"{prefix}materiel")
    star.calendar.createOrReplaceTempView(f"{prefix}calendar")
