"""The versioned catalogue: rating merges and report refreshes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelens import expected_sql as S
from cinelens.plans.feed import upsert_ratings
from cinelens.plans.refresh import delivered_rows, merge_into_store, refresh_reports
from cinelens.plans.reports import report_matrix
from cinelens.plans.store import TableStore
from cinelens.sources.catalog import Catalog, load_catalog
from tests.compare import assert_same, normalized
from tests.conftest import data_root

RATINGS = ["title_id", "rating", "votes", "updated_at"]


def rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merging_twice_changes_nothing(spark, scale, tmp_path):
    catalog, store = load_catalog(spark, data_root(scale)), TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        merged = merge_into_store(store, catalog.ratings, catalog.rating_updates)
        assert_same(merged, data_root(scale), S.UPSERTED_RATINGS)
        assert store.latest() == 0


@pytest.mark.parametrize("newest_first", [True, False])
def test_feeds_may_come_in_any_order(spark, newest_first, tmp_path):
    catalog, store = load_catalog(spark, data_root("sf0.001")), TableStore(spark, str(tmp_path / "store"))
    early = F.coalesce(F.col("updated_at") < F.lit(dt.datetime(2026, 4, 1)), F.lit(True))
    feeds = [catalog.rating_updates.where(early), catalog.rating_updates.where(~early)]
    for feed in feeds[::-1] if newest_first else feeds:
        merged = merge_into_store(store, catalog.ratings, feed)
    assert rows(merged.select(RATINGS)) == rows(upsert_ratings(catalog.ratings, catalog.rating_updates).select(RATINGS))


def refreshed(catalog, lines):
    """The catalogue as it should be after these deliveries, put together in one go."""
    tables = {t: catalog.table(t).unionByName(delivered_rows(lines, t)) for t in ("titles", "people", "credits", "ratings")}
    tables["ratings"] = upsert_ratings(tables["ratings"], catalog.rating_updates).select("title_id", "rating", "votes")
    return Catalog.from_frames(catalog.spark, **tables)


def marked(reports, before):
    """Report rows with whether their label is new, compared in plain Python."""
    old = {(r.scope, r.analysis, r.direction, r.label) for r in before}
    return normalized((*r, (r.scope, r.analysis, r.direction, r.label) not in old) for r in reports)


def test_refreshes_add_each_delivery_once(spark, tmp_path):
    catalog = load_catalog(spark, data_root("odd"))
    files = sorted(r[0] for r in catalog.tsv_lines.select("file_path").distinct().collect())
    first_lines = catalog.tsv_lines.where(F.col("file_path").isin(files[::2]))
    early = Catalog.from_frames(spark, tsv_lines=first_lines, **{t: catalog.table(t) for t in ("titles", "people", "credits", "ratings", "rating_updates")})
    store = TableStore(spark, str(tmp_path / "store"))

    before = report_matrix(catalog).collect()
    middle = report_matrix(refreshed(catalog, first_lines)).collect()
    last = report_matrix(refreshed(catalog, catalog.tsv_lines)).collect()
    assert rows(refresh_reports(store, early)) == marked(middle, before)
    assert rows(refresh_reports(store, catalog)) == marked(last, middle)
    assert any(r[-1] for r in marked(last, middle))
    # Nothing new: no version is written and no row is marked.
    assert rows(refresh_reports(store, catalog)) == marked(last, last)
    assert store.latest() == 1
    for table in ("titles", "people", "credits"):
        assert store.parts(table, 1).count() == catalog.table(table).unionByName(delivered_rows(catalog.tsv_lines, table)).count()


def test_stopped_refresh_is_done_again(spark, tmp_path):
    """What an uncommitted version left behind is not seen and is replaced."""
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("numbers", spark.range(5), 0)
    assert store.latest() is None
    store.write("numbers", spark.range(3), 0)
    store.commit(0)
    assert store.latest() == 0 and store.read("numbers", 0).count() == 3
    with pytest.raises(ValueError):
        store.write("numbers", spark.range(9), 0)
