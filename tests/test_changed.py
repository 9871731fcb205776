"""Published tables that take in changes."""

from __future__ import annotations

import pytest

from staylens.operators.latest import latest_per_key
from staylens.plans import publishing
from staylens.plans.exports import decode_dimension_docs
from staylens.sources import changed
from staylens.sources.published import current_version, publish, read_published
from staylens.sources.tables import export_docs
from staylens.sources.tables import listings as read_listings
from tests.conftest import assert_same_rows, rows_of, tables_dir


def _by_key(table, key="_id"):
    return {r[key]: r.asDict(recursive=True) for r in table.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_bring_the_dimensions_up_to_date(spark, tmp_path, scale):
    docs, listings = export_docs(spark, tables_dir(scale)), read_listings(spark, tables_dir(scale))
    publishing.publish_flat_dimensions(docs, str(tmp_path))
    old = {}
    for row in sorted(decode_dimension_docs(docs).collect(), key=lambda r: r["line_id"]):
        old[row["_id"]] = {name: row[name] for name in publishing.FLAT_DIMENSIONS}
    new = {}
    for row in listings.select("_id", "cancellation_policy", "summary", "amenities", "minimum_nights", "address", "host").collect():
        address, host = row["address"] or {}, row["host"] or {}
        new[row["_id"]] = {
            **{n: row[n] for n in ("cancellation_policy", "summary", "amenities", "minimum_nights")},
            **{n: address[n] if address else None for n in ("market", "country")},
            **{n: host[n] if host else None for n in ("host_id", "host_name", "host_is_superhost", "host_listings_count")},
        }
    want = [(k, "insert", None) for k in new.keys() - old.keys()] + [(k, "delete", None) for k in old.keys() - new.keys()]
    for k in old.keys() & new.keys():
        fields = tuple(sorted(n for n in new[k] if new[k][n] != old[k][n]))
        want += [(k, "update", fields)] if fields else []
    assert_same_rows(rows_of(publishing.publish_dimension_changes(listings, str(tmp_path))), want)
    assert {k: {n: v for n, v in r.items() if n != "_id"} for k, r in _by_key(changed.read_changed(spark, str(tmp_path), "_id")).items()} == new
    assert rows_of(publishing.publish_dimension_changes(listings, str(tmp_path))) == []
    with pytest.raises(publishing.PublishError):
        publishing.publish_dimension_changes(listings.where("false"), str(tmp_path))
    assert changed.read_changed(spark, str(tmp_path), "_id").count() == len(new)


def test_few_changes_stay_beside_the_base_until_they_are_many(spark, tmp_path):
    table, kind = str(tmp_path), "k long, v long, change string"
    rows = {k: (k, k, None) for k in range(100)}
    publish(spark.createDataFrame(list(rows.values()), kind), f"{table}/base")
    first = current_version(spark, f"{table}/base")
    for step, folded in ((range(0, 4), False), (range(2, 8), False), (range(90, 120), True), (range(5, 7), True)):
        for k in step:
            rows.pop(k, None) if k % 3 == 0 else rows.update({k: (k, k + len(step), "x")})
        wanted = spark.createDataFrame(list(rows.values()), kind)
        changes = changed.row_changes(changed.read_changed(spark, table, "k"), wanted, "k").checkpoint()
        changed.apply_changes(changes, table, "k")
        assert_same_rows(rows_of(changed.read_changed(spark, table, "k").select("k", "v", "change")), list(rows.values()))
        assert (current_version(spark, f"{table}/base") != first) == folded
    assert read_published(spark, f"{table}/changes").count() <= 2


def test_an_entry_twice_leaves_the_table_alone(spark, tmp_path):
    table = str(tmp_path)
    publish(spark.createDataFrame([(1, 1)], "k long, v long"), f"{table}/base")
    twice = spark.createDataFrame([(1, (2,)), (1, (3,))], "k long, row struct<v:long>")
    with pytest.raises(ValueError):
        changed.apply_changes(twice, table, "k")
    assert rows_of(changed.read_changed(spark, table, "k")) == [(1, 1)]
