import gzip
import json
import random
from collections import defaultdict

import pytest

from shelfrank.plans import ingest
from shelfrank.sources import genre_json
from shelfrank.sources.csv_exports import COLUMNS, HEADER
from shelfrank.sources.tables import SCHEMAS, create_literal_table, table_path
from tests.odd_tables import edge_case_csv_lines
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

IDS = '"user_id": "u2", "book_id": "b0"'

# Synthetic lines, some deliberately corrupted, mapped to their expected result: the values of
# is_read, rating and is_reviewed, or the quarantine reason.
JSON_LINES = {
    '{@, "is_read": true, "rating": 4, "review_text": "fine"}': (1, 4, 1),
    '{"review_text": " ", "rating": -7, "is_read": false, @}': (0, -7, 1),
    ' {@, "review_text": ""} ': (None, None, 0),
    '{@, "is_read": null, "rating": null, "review_text": null}': (None, None, 0),
    '{@, "Rating": "x", "shelf": {"rating": 1, "rating": []}, "_end": 3}': (
        None,
        None,
        0,
    ),
    '{@, "rating": "x", "rating": 2147483647}': (None, 2147483647, 0),
    r'{"user_id": "\u00752", "book\u005fid": "b0", "review_text": "\n"}': (
        None,
        None,
        1,
    ),
    '{@, "rating": 3, "rating": "3"}': "wrong_type",
    '{@, "rating": 4.0}': "wrong_type",
    '{@, "rating": 1e0}': "wrong_type",
    '{@, "rating": 2147483648}': "wrong_type",
    '{@, "is_read": 1}': "wrong_type",
    '{@, "is_read": "true"}': "wrong_type",
    '{@, "review_text": 5}': "wrong_type",
    '{@, "review_text": ["a"]}': "wrong_type",
    '{"user_id": 2, "book_id": "b0"}': "wrong_type",
    '{"user_id": "u2"}': "missing_id",
    '{@, "user_id": null}': "missing_id",
    "{}": "missing_id",
    '{"user_id": "U2", "book_id": "b0"}': "unknown_user",
    '{"user_id": "u2", "book_id": "b0 "}': "unknown_book",
    "{@": "malformed",
    "{@,}": "malformed",
    "{@} x": "malformed",
    "{@}]": "malformed",
    "{@}{@}": "malformed",
    "{@},{@}": "malformed",
    '{@},{"_end": "0"}]': "malformed",
    "[{@}]": "malformed",
    '{@, "x": NaN}': "malformed",
    '{@, "review_text": "open\t, "x": 1}': "malformed",
    '{@, "rating": 04}': "malformed",
    "{'user_id': 'u2', 'book_id': 'b0'}": "malformed",
    "null": "malformed",
    '""': "malformed",
    "7": "malformed",
    "\t": "malformed",
}


@pytest.fixture
def exports(tmp_path) -> str:
    lines_by_file = defaultdict(list)
    for _, name, line in edge_case_csv_lines():
        lines_by_file[name].append(line)
    (tmp_path / "exports").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "exports" / name).write_text("\r\n".join(lines), encoding="utf-8")
    return str(tmp_path / "exports")


def test_every_csv_line_is_loaded_skipped_or_quarantined(
    spark, exports, odd_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    loaded = ingest.ingest_interactions_csv(spark, exports, output_dir)

    valid_sql = (
        f"WITH {ingest.CSV_LINES_SQL} SELECT {', '.join(COLUMNS)} FROM good_csv_lines"
    )
    assert_same_rows(loaded, run_sql(valid_sql, odd_dir))
    invalid_sql = f"""WITH {ingest.CSV_LINES_SQL} SELECT file_name, raw_line, class AS reason
              FROM csv_lines WHERE class IN ('wrong_width', 'bad_value')"""
    quarantine = spark.read.parquet(table_path(output_dir, "quarantine"))
    assert_same_rows(quarantine, run_sql(invalid_sql, odd_dir))


def test_only_fully_valid_files_are_loaded(spark, tmp_path):
    # Synthetic exports, one of them deliberately corrupted.
    exports = {
        "100% a+b.csv": f"{','.join(COLUMNS)}\n1,2,1,3,0\n1,2,1,3,0\n\n,5000000000,,9,\n",
        "old/100% a+b.csv": "7,2,1,3.5,0\n7,2\n8,2,1,3,0\n",
        "file_name=in%2Fparts/part-0": " \n",
        "file_name=in%2Fparts/part-1": "\n",
    }
    for name, text in exports.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_text(text)
    raw_dir = str(tmp_path / "raw")
    output_dir = str(tmp_path / "out")

    assert collect_sorted_rows(
        ingest.check_and_load_csv_files(spark, raw_dir, output_dir)
    ) == [
        (
            "100% a+b.csv",
            5,
            2,
            3,
            0,
            ["int", "bigint", "int", "int", "int"],
            True,
            3,
            1,
        ),
        ("in/parts", 2, 2, 0, 0, [], True, 0, 0),
        (
            "old/100% a+b.csv",
            3,
            0,
            1,
            2,
            ["int", "int", "int", "double", "int"],
            False,
            0,
            0,
        ),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(table_path(output_dir, "interactions"))
    ) == [
        ("100% a+b.csv", None, 5_000_000_000, None, 9, None),
        *[("100% a+b.csv", 1, 2, 1, 3, 0)] * 2,
    ]
    assert spark.read.parquet(table_path(output_dir, "validation")).count() == 3
    assert spark.read.parquet(table_path(output_dir, "inferred_schema")).count() == 10
    with pytest.raises(FileExistsError):
        ingest.check_and_load_csv_files(spark, raw_dir, output_dir)


def test_existing_output_raises_and_is_not_overwritten(spark, exports, tmp_path):
    first_load = ingest.ingest_interactions_csv(spark, exports, str(tmp_path / "out"))
    original_rows = collect_sorted_rows(first_load)
    with pytest.raises(FileExistsError):
        ingest.ingest_interactions_csv(spark, exports, str(tmp_path / "out"))
    assert collect_sorted_rows(first_load) == original_rows


def test_json_lines_are_validated_against_schema(spark, odd_dir, tmp_path):
    outcomes = {line.replace("@", IDS): outcome for line, outcome in JSON_LINES.items()}
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "poetry.json").write_text(
        "\n".join([*outcomes, "", "  ", *outcomes])
    )
    output_dir = str(tmp_path / "out")

    loaded = ingest.ingest_genre_json(spark, str(tmp_path / "raw"), odd_dir, output_dir)

    valid_rows = [
        ("poetry", 2, 0, *values)
        for values in outcomes.values()
        if isinstance(values, tuple)
    ]
    schema = f"genre string, {SCHEMAS['interactions']}"
    assert_same_rows(loaded, create_literal_table(spark, valid_rows * 2, schema))
    invalid_rows = [
        ("poetry", line, reason)
        for line, reason in outcomes.items()
        if isinstance(reason, str)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(table_path(output_dir, "quarantine"))
    ) == sorted(invalid_rows * 2)
    poetry_partition = spark.read.parquet(
        f"{table_path(output_dir, 'genre_interactions')}/genre=poetry"
    )
    assert poetry_partition.count() == 2 * len(valid_rows)


def reference_parse_line(line: str) -> tuple | None:
    """Parse a line with Python's JSON parser and return its values, or None if it is invalid."""
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    user, book, is_read, rating, text = map(record.get, genre_json.FIELDS)
    type_checks = zip((is_read, rating, text), (bool, int, str), strict=True)
    if (user, book) != ("u2", "b0") or any(
        x is not None and type(x) is not t for x, t in type_checks
    ):
        return None
    return is_read, rating, bool(text)


def test_fuzzed_json_parsing_matches_python_parser(spark):
    # Synthetic lines, deliberately corrupted one or two characters at a time.
    templates = [
        r'{@, "is_read": true, "rating": -40, "review_text": "a\n\"b", "x": [1, {"y": null}]}',
        '{"rating": {"a": 1, "b": [2]}, "review_text": null, "is_read": false, "rating": 3, @}',
        '{"rating": {"a": 1, "a": 2}, @}',
    ]
    rng, lines = random.Random(1), set()
    for _ in range(8000):
        line = rng.choice(templates).replace("@", IDS)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(line))
            mutation = rng.choice(["", *'{}[]",:\\ \t0.e-+x/'])
            line = line[:offset] + mutation + line[offset + rng.randrange(2) :]
        lines.add(line)

    lines_df = create_literal_table(
        spark, [("poetry", x) for x in lines], "genre string, raw_line string"
    )
    user_map = create_literal_table(spark, [(2, "u2")], SCHEMAS["user_id_map"])
    book_map = create_literal_table(spark, [(0, "b0")], SCHEMAS["book_id_map"])
    parsed = genre_json.parse_lines(lines_df, user_map, book_map).collect()

    actual = {
        r.raw_line: None if r.reason else (r.is_read, r.rating, r.is_reviewed)
        for r in parsed
    }
    assert [line for line in lines if actual[line] != reference_parse_line(line)] == []


def test_genre_comes_from_partition_with_file_name_fallback(spark, tmp_path):
    rows = [("sci fi/100%+", "a"), ("007", "b"), ("é", "c"), ("", "e")]
    lines_df = create_literal_table(spark, rows, "genre string, raw_line string")
    lines_df.write.partitionBy("genre").text(str(tmp_path / "raw"))
    (tmp_path / "raw" / "young adult+5%.v2.json.gz").write_bytes(gzip.compress(b"d\n"))
    actual = collect_sorted_rows(
        genre_json.read_genre_files(spark, str(tmp_path / "raw"))
    )
    assert actual == sorted([*rows, ("young adult+5%.v2", "d")])


@pytest.mark.parametrize(
    ("file_format", "text", "schema", "id_type"),
    [
        ("csv", f"{HEADER}\n0,948,1,5,0", None, "int"),
        ("csv", f"{HEADER}\n0,948,1,5,0", SCHEMAS["interactions"], "bigint"),
        ("json", '{"book_id": 948, "rating": 5}', "book_id int, rating int", "int"),
    ],
    ids=["inferred csv", "declared csv", "json"],
)
def test_well_formed_files_convert_to_parquet(
    spark, tmp_path, file_format, text, schema, id_type
):
    (tmp_path / "raw").write_text(text)
    df = ingest.convert_to_parquet(
        spark, str(tmp_path / "raw"), str(tmp_path / "table"), file_format, schema
    )
    assert dict(df.dtypes)["book_id"] == id_type
    assert collect_sorted_rows(df.select("book_id", "rating")) == [(948, 5)]
