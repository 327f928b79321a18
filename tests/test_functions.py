"""Test column functions against Python's parsers. All malformed inputs are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import col, lit

from pitchlake.extract.match_pages import with_artifact
from pitchlake.extract.seasons import season_choices
from pitchlake.functions import html, times
from pitchlake.functions.json import is_json, with_json
from pitchlake.functions.urls import Site
from pitchlake.sources.tables import create_small_table
from tests.serial_job import MATCH_DATA_VARIABLE, PageParser, parse_match_document

SCHEMA = """id bigint, name string, rate double, ok boolean, codes map<string, int>,
            items array<struct<n: int, tags: array<bigint>, label: string>>"""
SHAPE = {
    "id": "bigint",
    "name": "string",
    "rate": "double",
    "ok": "boolean",
    "codes": {"*": "int"},
    "items": [{"n": "int", "tags": ["bigint"], "label": "string"}],
}
EDGE_CASE_VALUES = [
    None,
    True,
    7,
    -(2**40),
    2**70,
    1.0,
    2.5e30,
    float("nan"),
    [],
    [1],
    {},
    {"n": 1},
]
EDGE_CASE_VALUES += ["", "8", "1.5", "true", "NaN", '{"a": 1}', "é\n"]
VALID_VALUE_BY_TYPE = {
    "bigint": 2**40,
    "int": -3,
    "string": "text",
    "double": 0.25,
    "boolean": False,
}


def create_text_df(spark, values, name="text"):
    return create_small_table(
        spark, [{name: value} for value in values], f"{name} string"
    )


def evaluate(spark, values, column_fn):
    return [
        row[0]
        for row in create_text_df(spark, values)
        .select(column_fn(col("text")))
        .collect()
    ]


def random_value(shape, rng):
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(shape, list):
        return [random_value(shape[0], rng) for _ in range(rng.randrange(3))]
    if isinstance(shape, dict):
        return {
            key: random_value(inner, rng)
            for key, inner in shape.items()
            if rng.random() < 0.9
        }
    return VALID_VALUE_BY_TYPE[shape]


def typed(value, shape):
    if isinstance(shape, list):
        return (
            [typed(item, shape[0]) for item in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(shape, dict):
        if not isinstance(value, dict):
            return None
        if "*" in shape:
            return {key: typed(item, shape["*"]) for key, item in value.items()}
        return {key: typed(value.get(key), inner) for key, inner in shape.items()}
    matches_type = {
        "string": isinstance(value, str),
        "boolean": isinstance(value, bool),
        "int": type(value) is int and abs(value) < 2**31,
        "bigint": type(value) is int and abs(value) < 2**63,
        "double": type(value) in (int, float) and value == value,
    }
    return value if matches_type[shape] else None


def test_type_mismatch_nulls_only_the_affected_field(spark):
    rng = random.Random(5)
    documents = [random_value(SHAPE, rng) for _ in range(3000)]
    formats = [
        {},
        {"separators": (",", ":")},
        {"indent": 1, "separators": (" ,", " :")},
    ]
    df = create_text_df(
        spark, [json.dumps(document, **rng.choice(formats)) for document in documents]
    )
    for document, row in zip(documents, with_json(df, "text", SCHEMA, "doc").collect()):
        assert row.asDict(recursive=True)["doc"] == typed(document, SHAPE), row.text


def test_only_well_formed_json_is_accepted(spark):
    source = '{"id": 1, "name": "a\\"]}", "items": [{"tags": [1, 2]}], "skipped": {"x": [true]}}'
    cases = [source[:end] for end in range(len(source))]
    cases += [source[:pos] + source[pos + 1 :] for pos in range(len(source))]
    cases += [
        source + suffix
        for suffix in (" ", " x", "{}", ",{}", "]", "}", ",", '],"a":[1]}')
    ]
    cases += [
        source + suffix
        for suffix in ('],"whole":true} junk', '],"a":[1', ',{"k":true}]}')
    ]
    cases += ['{"n": 1, "n": 2, "rate": NaN}', '{"id": "1", "codes": {"a": 1, "a": 2}}']
    cases += [
        "{'id': 1}",
        "{id: 1}",
        "[]",
        "null",
        "3",
        '{"id": 1, "id": 2}',
        '{"a": "\t"}',
    ]
    parsed_df = with_json(create_text_df(spark, cases), "text", SCHEMA, "doc")
    for text, document, is_valid in parsed_df.withColumn(
        "valid", is_json(col("text"))
    ).collect():
        try:
            expected = (True, isinstance(json.loads(text), dict))
        except ValueError:
            expected = (False, False)
        assert (is_valid, document is not None) == expected, text


def test_page_documents_convert_losslessly_to_ascii_json(spark):
    literals = [
        "{a:1,b:'it\\'s \"so\"',c:\"Eto'o\",d:[NaN, NaN],NaN:'NaN',aNaN:\" NaN \"}",
        '{name:\u00a0"Zé\u2003 \r\n球 😀 \\u00a0\\n", matchId: "matchId: \\\\"}',
        '{text: "a; b};", less: "1 < 2 </p>", big: 12345678901234567890123, tiny: 1e-7}',
        '{long: "' + "word's; " * 50_000 + '", many: [' + "NaN," * 20_000 + "0]}",
        "{cut: [1, 2",
        "{a: undefined}",
        "null",
    ]
    templates = [
        "<script>\r\n {0} = {1};\r\n </script>",
        "<SCRIPT type='a>b'>var x = {{}};{0}={1}; go('it;s');</SCRIPT >",
        "<!-- <script>{0} = {{}}</script> --><p>{0} = {{}}</p><script>{0} = {1}</script>",
        "<script>{0} = {1};</script><script>{0} = {{later: 1}};</script>",
        '<a title="<!--"><script>{0} = {1} // it\'s the end</script>',
        "<a title='<script>'><script>{0} = {1}, x = {{}};</script>",
        "<script>{0} = {1}\n go()</script>",
    ]
    pages = [
        template.format(MATCH_DATA_VARIABLE, literal)
        for literal in literals
        for template in templates
    ]
    results = with_artifact(
        create_text_df(spark, [*pages, "<p>none</p>", ""], "body")
    ).collect()
    for page, row in zip(pages, results):
        expected = parse_match_document(page)
        assert row.verdict == ("bad_payload" if expected is None else "ok"), page[:200]
        if expected:
            assert row.content.isascii()
            assert list(json.loads(row.content).items()) == list(expected.items())
    assert [row.verdict for row in results[-2:]] == ["no_script"] * 2
    assert sum(row.verdict == "ok" for row in results) == 4 * len(templates)


def test_both_parsers_keep_last_value_of_duplicate_key(spark):
    duplicates = "id: 1, id: 2, codes: {a: 1, a: 2}"
    df = create_text_df(
        spark, [f"{{{duplicates}}}", f"{{{duplicates}, name: '45'}}", "{id: 1, id: 2}"]
    )
    parsed_df = with_json(df, "text", SCHEMA, "doc", javascript=True)
    assert parsed_df.selectExpr("doc.id", "doc.codes.a").collect() == [
        (2, 2),
        (2, 2),
        (2, None),
    ]


def test_consecutive_whitespace_collapses_to_one_space(spark):
    rng = random.Random(1)
    samples = [
        "".join(rng.choices("aé😀  \t\r\n\u00a0\u2003", k=size % 9))
        for size in range(2000)
    ]
    expected = [" ".join(f"<{sample}>".split())[1:-1] for sample in samples]
    assert evaluate(spark, samples, html.collapse_white_space) == expected


def test_select_options_match_html_parser(spark):
    options = (
        "<OPTION data-value=9 VALUE = '/Seasons/1?a&amp;b'>&nbsp;2024/25</OPTION>"
        '<optgroup label="x"><option title="value=0 >" value=/Seasons/2 selected><b>2013</b>'
        "<option>bare</option></optgroup>"
    )
    prefixes = [
        '<select id="seasons">',
        "<SELECT class='id=x'\r\n ID=seasons>",
        '<select data-id="seasons">',
        '<select id="seasons-compare">',
        '<select id="Seasons">',
        "<select title=' id=\"seasons\"'>",
        '<!-- <select id="seasons"><option></select> --><select id="seasons">',
        '<script>x = \'<select id="seasons"></select>\'</script><select id="seasons">',
        '<select id="seasons"></select><select id="seasons">',
        '<a title="<!--"><select id="seasons">',
    ]
    pages = [
        f"{prefix}{options}</select><select><option>z</select>" for prefix in prefixes
    ]
    pages.append(prefixes[0] + options * 3000)
    results = evaluate(
        spark, pages, lambda page: html.extract_select_options(page, "seasons")
    )
    for page, rows in zip(pages, results):
        assert (rows and [list(row) for row in rows]) == PageParser(page).options, page[
            :80
        ]


def test_season_choices_parses_and_classifies_options(spark):
    cases = {
        ("/Seasons/7/Seasons/8", "\u2003 2013 /14"): ("7", 2013, "kept"),
        ("Seasons/7b", "2012"): ("7b", 2012, "too_old"),
        ("/Seasons//7", "2020"): (None, 2020, "failed"),
        ("/seasons/7", "2020"): (None, 2020, "failed"),
        ("/Seasons/7", "20 20"): ("7", None, "failed"),
        ("/Seasons/7", "9" * 12): ("7", None, "failed"),
    }
    pages = [
        f'<select id="seasons"><option value="{value}">{label}'
        for value, label in cases
    ]
    assert [choices[0] for choices in evaluate(spark, pages, season_choices)] == [
        *cases.values()
    ]


def test_time_functions_ignore_session_time_zone(spark):
    # DST starts on this date in the session time zone: clocks jump from 02:00 to 03:00.
    start = datetime(2025, 3, 9, 1, 30)
    end = datetime(2025, 3, 9, 2, 30, 0, 5)
    tz_aware_time = datetime(2025, 3, 9, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    result_df = spark.range(1).select(
        times.seconds_between(times.time_literal(start), times.time_literal(end)).cast(
            "string"
        ),
        times.from_epoch_millis(times.floor_millis(lit(-1), 3_600_000)),
        times.has_happened(lit("2025-03-09T02:29:59"), tz_aware_time),
        times.has_happened(lit("2025-03-09T02:30:00"), tz_aware_time),
        times.has_happened(lit("2025-03-09T02:29:60"), tz_aware_time),
    )
    assert result_df.first() == (
        "3600.000005",
        datetime(1969, 12, 31, 23),
        True,
        False,
        None,
    )


def test_url_classification_uses_configured_site(spark):
    site = Site("https://other.example")
    urls = [
        "https://other.example/matches/1/live",
        "https://stats.example/matches/1/live",
        None,
    ]
    assert evaluate(spark, urls, site.kind) == ["live", None, None]
