"""Versions of observations, and landing rows again under the id of the city they describe."""

from dayledger.operators.repair import mended_batches, repaired_batches, unknown_ids, with_match
from dayledger.operators.versions import fact_versions, facts_as_of
from dayledger.operators.keyed_writes import apply_batches
from dayledger.spec import DIM_SCHEMA, FACT_SCHEMA, WEATHER
from rows import CITIES, batch, days, observation


def test_every_past_state_can_be_read_again(spark):
    landed = (batch(spark, [*days("rig"), *days("lis")], 3).union(batch(spark, [observation("rig", "2025-03-01", 4)], 5))
              .union(batch(spark, days("rig"), 7)).union(batch(spark, [observation("rig", temperature_2m_max=99.0)], 8)))
    none = spark.createDataFrame([], FACT_SCHEMA)
    facts = apply_batches(none, batch(spark, days("rig", n=1), 1), None)
    versions = fact_versions(facts, landed)
    assert sorted((r.version, r.from_batch, r.to_batch) for r in versions.filter(
        "city_id = 'rig' AND observed_date = '2025-03-01'").collect()) == [(1, None, 5), (2, 5, 7), (3, 7, None)]
    for b in range(2, 9):
        want = apply_batches(facts, landed.filter(f"batch_id <= {b}"), None)
        assert sorted(facts_as_of(versions, b).collect()) == sorted(want.select(*WEATHER.fact_columns).collect())


def test_rows_with_a_mistaken_id_land_again_whole(spark):
    dim = spark.createDataFrame([*CITIES, ("RIG2", "Riga", "LV", 1.0, 2.0)], DIM_SCHEMA)
    odd = [observation(" Rig", "2025-03-01"), observation("rig", "2025-03-02")]
    by_place = observation("lis", "2025-03-01") | {"city_id": "x1", "city_name": "LISBON "}
    landed = batch(spark, odd, 1).union(batch(spark, [by_place], 2)).union(
        batch(spark, [observation("osl") | {"city_id": None, "latitude": None}], 3)).union(batch(spark, days("osl"), 4))
    matched = with_match(landed, dim)
    assert {tuple(r) for r in unknown_ids(matched).collect()} == {(" Rig", "rig", 1), ("x1", "lis", 1), (None, None, 1)}
    again = repaired_batches(matched)
    assert again.columns == landed.columns
    assert sorted((r.batch_id, r.city_id) for r in again.collect()) == [(1, "rig"), (1, "rig"), (2, "lis")]


def test_only_batches_with_a_match_are_listed_for_repair(spark):
    """Made-up landings: only the second batch has an id that a city can be found for."""
    dim = spark.createDataFrame([("rig", "Riga", "LV", 56.9496, 24.1052)], DIM_SCHEMA)
    nowhere = observation("xyz") | {"city_name": "Nowhere"}
    landed = batch(spark, [observation("rig"), nowhere], 1).unionByName(
        batch(spark, [observation(" RIG"), observation("rig", "2025-03-02")], 2))
    mended = mended_batches(with_match(landed, dim))
    assert [r.batch_id for r in mended.collect()] == [2]
