"""Synthetic tables built by Spark: nested employee records and numbered text messages.

Every generated value is a function of (seed, row id, field name) only, through a 64-bit hash, so a
table comes out the same whatever the partitioning, and any executor can recompute a lost split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word lists for invented people and places. Some surnames carry apostrophes on purpose.
FIRST_NAMES = [
    "Ada", "Bram", "Cora", "Dmitri", "Elif", "Farah", "Gideon", "Hana", "Ines", "Joaquín",
    "Kasia", "Liam", "Maëlle", "Nadia", "Oskar", "Priya", "Quentin", "Rosa", "Sven", "Tamsin",
    "Uma", "Viktor", "Wen", "Ximena", "Yusuf", "Zora",
]
LAST_NAMES = [
    "O'Brien", "D'Angelo", "Abbott", "Brennan", "Castillo", "Dubois", "Eriksen", "Fischer",
    "García", "Haddad", "Ito", "Jansen", "Kowalski", "Lindqvist", "Moreau", "Nakamura",
    "O'Neill", "Petrov", "Quinn", "Rossi", "Schmidt", "Tanaka", "Umarov", "Varga", "Wójcik",
]
STREET_NAMES = [
    "Acorn", "Birch", "Canal", "Dover", "Elm", "Ferry", "Granary", "Harbour", "Ivy", "Juniper",
    "Kiln", "Lark", "Mill", "Nettle", "Orchard", "Quarry", "Rowan", "Salt", "Tanner", "Willow",
]
STREET_SUFFIXES = ["Street", "Road", "Lane", "Avenue", "Close", "Row", "Way", "Court"]
CITIES = [
    "Ashford", "Bramley", "Carrow", "Dunmere", "Easton", "Fairholt", "Glenrock", "Hollins",
    "Kestrel Bay", "Larkspur", "Millbeck", "Northwold", "Oakhurst", "Pennock", "Quarrystone",
    "Redcliff", "Stanbury", "Thornton", "Westerly", "Yarrow",
]
# (two-letter code, country name) pairs.
COUNTRIES = [
    ("GB", "United Kingdom"), ("IE", "Ireland"), ("FR", "France"), ("DE", "Germany"),
    ("ES", "Spain"), ("IT", "Italy"), ("NL", "Netherlands"), ("SE", "Sweden"),
    ("PL", "Poland"), ("PT", "Portugal"), ("US", "United States"), ("CA", "Canada"),
    ("JP", "Japan"), ("IN", "India"), ("BR", "Brazil"), ("MX", "Mexico"),
]
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example"]

# Field kinds the generator knows, as used by the employee record template.
KINDS = [
    "name", "uuid4", "email", "phone_number", "address", "country_code", "city", "country",
    "postalcode", "street_address",
]


def _h(seed: int, field: str, salt: str = "") -> Column:
    """Non-negative 63-bit hash of (seed, id, field, salt)."""
    return F.abs(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field + "\x00" + salt)) % F.lit(2**62))


def _pick(words: list[str], seed: int, field: str, salt: str = "") -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (_h(seed, field, salt) % len(words) + 1).cast("int"))


def _digits(seed: int, field: str, salt: str, width: int) -> Column:
    return F.lpad((_h(seed, field, salt) % (10**width)).cast("string"), width, "0")


def fake_value(kind: str, seed: int, field: str) -> Column:
    """One invented value of a kind, a function of (seed, id, field) only."""
    first = _pick(FIRST_NAMES, seed, field, "first")
    last = _pick(LAST_NAMES, seed, field, "last")
    street = F.concat_ws(
        " ",
        (_h(seed, field, "no") % 998 + 1).cast("string"),
        _pick(STREET_NAMES, seed, field, "street"),
        _pick(STREET_SUFFIXES, seed, field, "suffix"),
    )
    city = _pick(CITIES, seed, field, "city")
    postcode = _digits(seed, field, "post", 5)
    country_idx = (_h(seed, field, "country") % len(COUNTRIES) + 1).cast("int")
    if kind == "name":
        return F.concat_ws(" ", first, last)
    if kind == "uuid4":
        hexits = F.sha2(F.concat_ws("|", F.lit(seed), F.col("id").cast("string"), F.lit(field)), 256)
        variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (_h(seed, field, "v") % 4 + 1).cast("int"))
        return F.concat(
            F.substring(hexits, 1, 8), F.lit("-"),
            F.substring(hexits, 9, 4), F.lit("-4"),
            F.substring(hexits, 13, 3), F.lit("-"), variant,
            F.substring(hexits, 16, 3), F.lit("-"),
            F.substring(hexits, 19, 12),
        )
    if kind == "email":
        user = F.lower(F.regexp_replace(F.concat_ws(".", first, last), "[^A-Za-z.]", ""))
        return F.concat(user, _digits(seed, field, "mail", 2), F.lit("@"), _pick(EMAIL_DOMAINS, seed, field, "dom"))
    if kind == "phone_number":
        return F.concat(
            F.lit("+44 "), _digits(seed, field, "p1", 4), F.lit(" "), _digits(seed, field, "p2", 6)
        )
    if kind == "street_address":
        return street
    if kind == "address":
        return F.concat(street, F.lit("\n"), city, F.lit(" "), postcode)
    if kind == "city":
        return city
    if kind == "postalcode":
        return postcode
    if kind == "country_code":
        return F.element_at(F.array(*[F.lit(c) for c, _ in COUNTRIES]), country_idx)
    if kind == "country":
        return F.element_at(F.array(*[F.lit(n) for _, n in COUNTRIES]), country_idx)
    raise ValueError(f"unknown value kind {kind!r}")


def generate_records(
    spark: SparkSession, template: dict, n: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """``n`` rows of nested records from a template mapping field name to kind (or sub-template).

    Returns the row number ``row_id`` (0 to n-1) and one struct or string column per template
    field.
    """

    def build(spec: dict, prefix: str) -> list[Column]:
        cols = []
        for name, kind in spec.items():
            path = f"{prefix}.{name}" if prefix else name
            if isinstance(kind, dict):
                cols.append(F.struct(*build(kind, path)).alias(name))
            else:
                cols.append(fake_value(kind, seed, path).alias(name))
        return cols

    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return base.select(F.col("id").alias("row_id"), *build(template, ""))


def generate_sequence(spark: SparkSession, prefix: str, start: int, stop: int) -> DataFrame:
    """Numbered text messages ``prefix + i`` for ``start <= i < stop``."""
    return spark.range(start, stop).select(
        "id", F.concat(F.lit(prefix), F.col("id").cast("string")).alias("text")
    )
