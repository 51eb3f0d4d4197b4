"""The command-line front end maps its codes to the ranked report."""

import pytest

from cinelens.__main__ import parse_args
from cinelens.plans.reports import ranked_report
from cinelens.sources.catalog import load_catalog
from cinelens.sources.schemas import TABLE_SCHEMAS, TSV_FILE_NAMES
from cinelens.sources.tsv_files import write_tsv


def test_codes_and_defaults():
    args = parse_args(["/data", "m", "c"])
    assert (args.scope, args.analysis, args.n, args.order) == ("m", "c", None, "d")
    args = parse_args(["/data", "a", "w", "5", "a"])
    assert (args.n, args.order) == (5, "a")


@pytest.mark.parametrize("argv", [["/data", "x", "w"], ["/data", "a", "q"], ["/data", "a", "w", "ten"]])
def test_invalid_codes_are_errors(argv):
    with pytest.raises(SystemExit):
        parse_args(argv)


@pytest.mark.parametrize("analysis", ["words", "actors", "ratings"])
def test_reports_from_source_files_equal_those_from_parquet(spark, tmp_path, analysis):
    rows = {
        "titles": [("tt1", "movie", "A Long Day"), ("tt2", "movie", "Day and Night"), ("tt3", "short", "Night")],
        "people": [("nm1", "Ada"), ("nm2", "Bo")],
        "credits": [("tt1", 1, "nm1", "actor", "x", "x"), ("tt2", 1, "nm1", "actor", "x", "x"), ("tt2", 2, "nm2", "actor", "x", "x")],
        "ratings": [("tt1", 7.5, 10), ("tt2", 8.0, 20), ("tt3", 9.0, 5)],
    }
    for name, values in rows.items():
        table = spark.createDataFrame(values, TABLE_SCHEMAS[name])
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
        write_tsv(table, str(tmp_path / TSV_FILE_NAMES[name]))
    stored, delivered = (ranked_report(load_catalog(spark, str(tmp_path), fmt), "movies", analysis, "desc", 10).collect()
                         for fmt in ("parquet", "tsv"))
    assert stored == delivered and stored
