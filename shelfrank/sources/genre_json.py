"""Strict parsing of genre files: one JSON object per line, with alphanumeric external ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.files import read_lines

# Maps each field to its SQL type and the required type of its JSON value.
FIELDS = {
    "user_id": ("string", "STRING"),
    "book_id": ("string", "STRING"),
    "is_read": ("boolean", "BOOLEAN"),
    "rating": ("int", "BIGINT"),
    "review_text": ("string", "STRING"),
}
COLUMNS = ("genre", "user_id", "book_id", "is_read", "rating", "is_reviewed")

# Fields are declared as variants because Spark would otherwise silently coerce numbers to strings.
_RECORD_SCHEMA = (
    f"struct<{', '.join(f'{name} variant' for name in FIELDS)}, _end string>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def read_genre_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the JSON files under `path` as `genre` and `raw_line`.

    The genre comes from the `genre=<name>` partition directory, falling back to the file name
    without its extension.
    """
    stem_sql = "regexp_replace(substring_index(file, '/', -1), '[.]jsonl?([.][a-z0-9]+)?$', '')"
    lines = read_lines(spark, path, "genre")
    return lines.selectExpr(f"coalesce(partition, {stem_sql}) AS genre", "raw_line")


def parse_lines(
    lines: DataFrame, user_map: DataFrame, book_map: DataFrame
) -> DataFrame:
    """Parse all non-blank lines and map their external ids to internal ids.

    The result has `COLUMNS`, `review_text`, `raw_line` and a rejection `reason`, which is null for
    valid lines.
    """
    users = user_map.selectExpr("external_id AS user_key", "user_id")
    books = book_map.selectExpr("external_id AS book_key", "book_id")
    return (
        _parse_json_records(lines.where("trim(raw_line) != ''"))
        .withColumnsRenamed({"user_id": "user_key", "book_id": "book_key"})
        .join(users, "user_key", "left")
        .join(books, "book_key", "left")
        .selectExpr(
            "genre",
            "user_id",
            "book_id",
            "int(is_read) AS is_read",
            "rating",
            "if(review_text != '', 1, 0) AS is_reviewed",
            "review_text",
            "raw_line",
            """CASE WHEN malformed THEN 'malformed'
                    WHEN mistyped THEN 'wrong_type'
                    WHEN user_key IS NULL OR book_key IS NULL THEN 'missing_id'
                    WHEN user_id IS NULL THEN 'unknown_user'
                    WHEN book_id IS NULL THEN 'unknown_book' END AS reason""",
        )
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NULL").drop("raw_line", "reason")


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NOT NULL").select("genre", "raw_line", "reason")


def _parse_json_records(lines: DataFrame) -> DataFrame:
    # Spark ignores anything after a line's first JSON value. To detect trailing content, wrap the
    # line in an array followed by a sentinel: the line's own hash, which the input cannot spoof.
    sentinel_sql = "string(xxhash64(raw_line))"
    wrapped_json = F.expr(
        f"""concat('{{"items":[', raw_line, ',{{"_end":"', {sentinel_sql}, '"}}]}}')"""
    )
    parsed = F.from_json(
        wrapped_json,
        f"items array<{_RECORD_SCHEMA}>, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    well_formed_sql = (
        f"damaged IS NULL AND size(items) = 2 AND get(items, 1)._end = {sentinel_sql}"
    )
    field_exprs = {
        name: f"try_variant_get(record.{name}, '$', '{sql_type}')"
        for name, (sql_type, _) in FIELDS.items()
    }
    type_mismatch_sql = " OR ".join(
        f"""CASE coalesce(schema_of_variant(record.{name}), 'VOID') WHEN 'VOID' THEN false
            WHEN '{json_type}' THEN {field_exprs[name]} IS NULL ELSE true END"""
        for name, (_, json_type) in FIELDS.items()
    )
    return (
        # The generator blocks predicate pushdown, which would repeat the parse for later filters.
        lines.select("genre", "raw_line", F.inline(F.array(parsed)))
        .selectExpr(
            "genre", "raw_line", f"if({well_formed_sql}, get(items, 0), NULL) AS record"
        )
        .selectExpr(
            "genre",
            "raw_line",
            "record IS NULL AS malformed",
            f"{type_mismatch_sql} AS mistyped",
            *[f"{expr} AS {name}" for name, expr in field_exprs.items()],
        )
    )
