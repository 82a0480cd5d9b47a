import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dayledger.functions.numbers import percent_text, shortest_float_text
from dayledger.plans.warehouse import Warehouse, export_history, restore_history_files
from dayledger.spec import DIM_SCHEMA, FACT_SCHEMA
from rows import CITIES

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


coordinate = st.builds(lambda i, k: round(i / 10 ** k, k),
                       st.integers(-180 * 10 ** 6, 180 * 10 ** 6), st.integers(0, 8))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(finite, min_size=1, max_size=200), st.lists(coordinate, min_size=1,
                                                            max_size=200))
def test_float_text_reads_back_and_matches_python_for_coordinates(spark, values, coords):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_float_text(F.col("x"))).collect()]
    assert [float(g) for g in got] == values
    df = spark.createDataFrame([(v,) for v in coords], "x double")
    got = [r[0] for r in df.select(shortest_float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in coords]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1,
                max_size=200))
def test_percent_text_matches_python(spark, pairs):
    pairs = [(min(k, n), n) for k, n in pairs]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = [r[0] for r in df.select(
        percent_text(F.col("k").cast("double") / F.col("n").cast("double"))).collect()]
    assert got == [f"{k / n:.1%}"[:-1] for k, n in pairs]


measure = st.one_of(st.none(), st.just(float("nan")), finite)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["rig", "rig ", " lis", "a,b", 'q"t', '"']),
                          st.integers(0, 1500), measure, measure, measure, measure, measure),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])))
def test_export_then_restore_is_exact(spark, tmp_path_factory, rows):
    base = dt.date(2023, 1, 1)
    facts = spark.createDataFrame(
        [(c, base + dt.timedelta(days=d), *m, dt.datetime(2026, 1, 1)) for c, d, *m in rows],
        FACT_SCHEMA)
    root = str(tmp_path_factory.mktemp("roundtrip"))
    dim = spark.createDataFrame(CITIES, DIM_SCHEMA)
    source = Warehouse.create(spark, root + "/a", dim, facts)
    out, n = export_history(source)
    assert n == len(rows)
    target = Warehouse.create(spark, root + "/b", dim)
    restore_history_files(target, out)

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    want = sorted(map(key, facts.drop("loaded_at").collect()), key=repr)
    got = sorted(map(key, target.read_facts().drop("loaded_at").collect()), key=repr)
    assert got == want
