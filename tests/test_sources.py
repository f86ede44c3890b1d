"""Parsing of API responses and cached files. Responses are synthetic, and some are intentionally malformed."""

import pytest
from pyspark.sql.functions import col

from panelmill.sources import csv_exports, paged, sdmx
from panelmill.sources.responses import classify_responses
from tests.made_up import make_codelist, make_dataset, make_page, make_series
from tests.support import assert_rows


@pytest.fixture
def responses(frame):
    def make_responses(*bodies, request="listing"):
        return frame(
            [(n, request, body) for n, body in enumerate(bodies)],
            "payload_id bigint, request string, body string",
        )

    return make_responses


def test_only_complete_strict_json_is_valid(responses):
    page = make_page([{"id": "1"}, None, 3])
    cases = {
        None: ("missing", 0),
        page: ("ok", 3),
        f" {page}\n": ("ok", 3),
        '[{"a": 1, "a": 2}, [1]]': ("ok", 1),
    }
    cases |= dict.fromkeys(
        [page + ',"a":1', '[{}, ["raw\ttab"]]', "[{}, [1,]]"], ("malformed", 0)
    )
    cases |= dict.fromkeys(
        [
            "",
            " ",
            "<html>",
            page[:-1],
            page + "]",
            page + ",1",
            "[{}, [{'a': 1}]]",
            "[{}, [NaN]]",
        ],
        ("malformed", 0),
    )
    cases |= dict.fromkeys(
        [
            "null",
            "7",
            "{}",
            '[{"message": "x"}]',
            make_page(None),
            make_page([]),
            '[{}, "[1]"]',
            '[{}, {"a": 1}]',
        ],
        ("empty", 0),
    )
    df = classify_responses(responses(*cases), paged.PAGE_RECORDS)
    assert_rows(
        df.select("body", "status", "n_records"),
        [(body, *expected) for body, expected in cases.items()],
    )


def test_record_fields_are_case_sensitive_and_unescaped(responses):
    records_df = paged.wb_records(
        responses(make_page([{"id": 'Zoë "Z"', "NAME": "x"}, {"name": ""}], 4)),
        paged.SOURCE_RECORD,
    )
    assert_rows(records_df, [(0, 0, 4, 'Zoë "Z"', None), (0, 1, 4, None, "")])


def test_unpaired_surrogate_does_not_invalidate_page(responses):
    raw_df = responses(make_page([{"id": "1", "name": "cut \ud83d"}, {"id": "2"}]))
    assert_rows(
        paged.wb_records(raw_df, paged.SOURCE_RECORD).select("id"), [("1",), ("2",)]
    )


def test_source_lookup_returns_last_match_and_lowercases_only_catalog_names(responses):
    catalog_df = responses(
        make_page([{"id": "1", "name": "Survey"}]),
        make_page([{"id": "2", "name": "SURVEY"}, {"id": "3", "name": "survey "}]),
    )
    assert_rows(
        paged.wb_source_lookup(catalog_df, ["survey", "Survey"]),
        [("survey", "2"), ("Survey", "")],
    )


def test_source_lookup_uses_unicode_lowercasing(responses):
    names = ["BAN\N{KELVIN SIGN}", "ENQUÊTE", "İD", "ſet", None]
    catalog_df = responses(
        make_page(
            [
                {"id": str(source_id), "name": name}
                for source_id, name in enumerate(names)
            ]
        )
    )
    expected = {"bank": "0", "enquête": "1", "İD".lower(): "2", "id": "", "set": ""}
    assert_rows(paged.wb_source_lookup(catalog_df, list(expected)), expected.items())


def test_missing_pages_are_detected_across_blocks_despite_duplicates(responses):
    fetched_pages = [
        page for page in range(1, 9001) if page not in (2, 4096, 4097, 9000)
    ]
    incomplete_df = responses(
        *[make_page([{}], page, 9000) for page in [*fetched_pages, 1, 0, 9500]],
        request="long",
    )
    invalid_df = responses(
        make_page([{}], "1", 1),
        make_page([{}], 1.5, 2),
        make_page([], 1, 1),
        None,
        request="never good",
    )
    complete_df = responses(
        make_page([{}], 1, 1), make_page([{}], 2, 2), request="whole"
    )
    assert_rows(
        paged.missing_pages(incomplete_df.union(invalid_df).union(complete_df)),
        [
            ("long", 8999, 8999, 9000, 8998, "2,4096,4097,9000", False),
            ("never good", 4, 0, None, 0, "", False),
            ("whole", 2, 2, 2, 2, "", True),
        ],
    )


def test_missing_page_ranges_scale_to_large_page_counts(responses):
    sparse_df = responses(
        *[make_page([{}], page, 2_000_000_000) for page in (-1, 3, 4, 4, 9)],
        request="huge",
    )
    complete_df = responses(
        make_page([{}], 1, 1), make_page([{}], 7, 1), "<html>", request="whole"
    )
    max_int_df = responses(make_page([{}], 0, 2**31 - 1), request="limit")
    assert_rows(
        paged.missing_page_ranges(sparse_df.union(complete_df).union(max_int_df)),
        [
            ("huge", 1, 2),
            ("huge", 5, 8),
            ("huge", 10, 2_000_000_000),
            ("limit", 1, 2**31 - 1),
        ],
    )


def test_duplicate_codes_keep_first_position_and_last_description(responses):
    first_df = responses(
        make_codelist("L", {"B": "old", "NA": "kept"}),
        make_codelist("M", {"B": "other list"}),
    )
    second_df = responses(make_codelist("L", {"A": "late", "B": None}))
    assert_rows(
        sdmx.add_code_ordinals(sdmx.sdmx_codelist(first_df, second_df)),
        [
            ("L", "B", None, 1),
            ("L", "NA", "kept", 2),
            ("L", "A", "late", 3),
            ("M", "B", "other list", 1),
        ],
    )


def test_singleton_series_and_observations_are_included_by_default(responses):
    series = make_series("NA", "X", {"2016": None, "2017": "1.5", "2018": "n/a"})
    raw_df = responses(
        make_dataset({"@FREQ": "A"}, series),
        make_dataset(make_series("NA", "X", {"2017": 2})),
        '{"CompactData": {}}',
    )
    non_singleton_rows = [
        (0, 1, 1, "A", "NA", "X", "2017", 1.5),
        (0, 1, 2, "A", "NA", "X", "2018", None),
    ]
    assert_rows(
        sdmx.sdmx_observations(raw_df),
        [*non_singleton_rows, (1, 0, 0, "A", "NA", "X", "2017", 2.0)],
    )
    assert_rows(
        sdmx.sdmx_observations(raw_df, keep_singletons=False), non_singleton_rows
    )


def test_observation_filter_accepts_lists_predicates_or_dataframes(responses, frame):
    periods = {"2016": 1, "2017": 2, "2018": 3, "2017-Q1": 4}
    body = make_dataset(
        make_series("NA", "X", periods),
        make_series("NA", "Y", periods),
        make_series("ZZ", "X", periods),
        make_series("NA", "X", {"2017-Q2": 5}, "Q"),
    )
    observations_df = sdmx.sdmx_observations(responses(body))
    for areas in (["NA"], col("area") < "Z", frame([("NA",), ("NA",)], "area string")):
        filtered_df = sdmx.filter_sdmx_observations(
            observations_df, areas=areas, codes=["X"], years=(2017, 2018)
        )
        assert_rows(filtered_df.select("year", "value"), [(2017, 2.0), (2018, 3.0)])
    assert_rows(
        sdmx.filter_sdmx_observations(
            observations_df, freq="Q", years=(2017, 2017)
        ).select("value"),
        [(5.0,)],
    )


def test_csv_rows_are_parsed_using_their_file_header(frame):
    body = ',c,y,"a, ""b""",n\r\n0,NA,2004,1.5,7\r\n\r\n1,"x, y",2004.0,..,\r\n'
    body += '2,short\r\n3,z,2005,1,"open\r\n4,,2006,"",-8'
    files_df = frame([(1, body), (2, None)], "file_id bigint, body string")
    assert_rows(
        csv_exports.panel_cells(files_df).drop("file_id"),
        [
            (2, 4, "NA", 2004, 'a, "b"', 1.5),
            (2, 5, "NA", 2004, "n", 7.0),
            (4, 4, "x, y", None, 'a, "b"', None),
            (7, 5, None, 2006, "n", -8.0),
        ],
    )
    assert_rows(
        csv_exports.infer_column_types(files_df).drop("file_id"),
        [
            (1, "", 3, 0, "integer"),
            (2, "c", 2, 1, "string"),
            (3, "y", 3, 0, "double"),
            (4, 'a, "b"', 2, 1, "string"),
            (5, "n", 2, 1, "integer"),
        ],
    )
