"""Declared schemas, keys and widths of the catalogue, kept as data.

The import tables are the dump files after a plain typed load, with lists
still held as comma-separated text.  Dump columns bind by position, in the
order given here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
B = T.BooleanType()
RATING = T.DecimalType(3, 1)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# The seven import tables: name -> schema (nullable False marks NOT NULL).
IMPORT_SCHEMAS: dict[str, T.StructType] = {
    "title_basics_import": _struct(
        ("tconst", S, False), ("titleType", S, True), ("primaryTitle", S, True),
        ("originalTitle", S, True), ("isAdult", B, True), ("startYear", I, True),
        ("endYear", I, True), ("runtimeMinutes", I, True), ("genres", S, True)),
    "akas": _struct(
        ("title_id", S, False), ("ordering", I, False), ("title", S, True),
        ("region", S, True), ("language", S, True), ("types", S, True),
        ("attributes", S, True), ("is_original_title", B, True)),
    "crew_import": _struct(
        ("tconst", S, False), ("directors", S, True), ("writers", S, True)),
    "episode": _struct(
        ("tconst", S, False), ("parent_tconst", S, False),
        ("season_number", I, True), ("episode_number", I, True)),
    "ratings": _struct(
        ("tconst", S, False), ("averageRating", RATING, True), ("numVotes", I, True)),
    "name_basics_import": _struct(
        ("nconst", S, False), ("primaryName", S, True), ("birthYear", I, True),
        ("deathYear", I, True), ("primaryProfession", S, True),
        ("knownForTitles", S, True)),
    "principals": _struct(
        ("tconst", S, False), ("ordering", I, False), ("nconst", S, True),
        ("category", S, True), ("job", S, True), ("characters", S, True)),
}


@dataclass(frozen=True)
class DumpKind:
    """One kind of dump file: its name, the table it loads and its schema."""

    kind: str
    table: str

    @property
    def schema(self) -> T.StructType:
        return IMPORT_SCHEMAS[self.table]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> set[str]:
        return {f.name for f in self.schema.fields if not f.nullable}


# Dump file kinds, in the order the import loads them, and their tables.
DUMP_KINDS: dict[str, DumpKind] = {
    k.kind: k for k in (
        DumpKind("title.akas", "akas"),
        DumpKind("title.basics", "title_basics_import"),
        DumpKind("title.crew", "crew_import"),
        DumpKind("title.episode", "episode"),
        DumpKind("title.ratings", "ratings"),
        DumpKind("name.basics", "name_basics_import"),
        DumpKind("title.principals", "principals"),
    )
}

# Declared source keys: table -> (id column, ordering column or None).
SOURCE_KEYS: dict[str, tuple[str, str | None]] = {
    "title_basics_import": ("tconst", None),
    "akas": ("title_id", "ordering"),
    "crew_import": ("tconst", None),
    "episode": ("tconst", None),
    "ratings": ("tconst", None),
    "name_basics_import": ("nconst", None),
    "principals": ("tconst", "ordering"),
}

# Declared references to title_basics_import.tconst: (constraint, table, column).
SOURCE_REFERENCES: list[tuple[str, str, str]] = [
    ("akas_title_id_fkey", "akas", "title_id"),
    ("episode_parent_tconst_fkey", "episode", "parent_tconst"),
    ("episode_tconst_fkey", "episode", "tconst"),
    ("principals_tconst_fkey", "principals", "tconst"),
    ("ratings_tconst_fkey", "ratings", "tconst"),
]

# Warehouse primary and unique keys: (table, key columns).
WAREHOUSE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("dim_date", ("date_key",)),
    ("dim_person", ("person_key",)),
    ("dim_person", ("nconstid",)),
    ("dim_role", ("role_key",)),
    ("dim_role", ("category", "job", "character_name")),
    ("dim_title", ("title_key",)),
    ("dim_title", ("tconstid",)),
    ("fact_title_principals", ("title_key", "person_key", "role_key", "principal_ordering")),
]

# Warehouse references: (fact table, column, dimension table, dimension column).
WAREHOUSE_REFERENCES: list[tuple[str, str, str, str]] = [
    ("fact_title_ratings", "title_key", "dim_title", "title_key"),
    ("fact_title_ratings", "date_key", "dim_date", "date_key"),
    ("fact_title_principals", "title_key", "dim_title", "title_key"),
    ("fact_title_principals", "person_key", "dim_person", "person_key"),
    ("fact_title_principals", "role_key", "dim_role", "role_key"),
]

# Columns declared NOT NULL, import tables first, then the warehouse.
REQUIRED_COLUMNS: list[tuple[str, str]] = [
    ("akas", "title_id"), ("akas", "ordering"),
    ("crew_import", "tconst"),
    ("episode", "tconst"), ("episode", "parent_tconst"),
    ("name_basics_import", "nconst"),
    ("principals", "tconst"), ("principals", "ordering"),
    ("ratings", "tconst"),
    ("title_basics_import", "tconst"),
    ("dim_date", "date_key"), ("dim_date", "year"), ("dim_date", "decade"),
    ("dim_date", "century"),
    ("dim_person", "person_key"), ("dim_person", "nconstid"),
    ("dim_role", "role_key"),
    ("dim_title", "title_key"), ("dim_title", "tconstid"),
    ("fact_title_principals", "title_key"), ("fact_title_principals", "person_key"),
    ("fact_title_principals", "role_key"), ("fact_title_principals", "principal_ordering"),
]

# Declared text widths of warehouse columns: (table, column, max characters).
COLUMN_WIDTHS: list[tuple[str, str, int]] = [
    ("dim_person", "primary_name", 255),
    ("dim_person", "profession_1", 100),
    ("dim_person", "profession_2", 100),
    ("dim_person", "profession_3", 100),
    ("dim_role", "job", 300),
    ("dim_role", "character_name", 500),
    ("dim_title", "title_type", 50),
    ("dim_title", "parent_tconst", 15),
    ("dim_title", "title_language", 50),
    ("dim_title", "genre_1", 50),
    ("dim_title", "genre_2", 50),
    ("dim_title", "genre_3", 50),
]

# Title types of each broad type; every other type, NULL included, is 'Other'.
TELEVISION_TYPES = ["tvEpisode", "tvMiniSeries", "tvMovie", "tvPilot", "tvSeries",
                    "tvShort", "tvSpecial"]
FILM_TYPES = ["movie", "short", "video"]

WAREHOUSE_TABLES = ["dim_date", "dim_person", "dim_role", "dim_title",
                    "fact_title_ratings", "fact_title_principals"]
