"""Property tests: keyed upserts give the same store whatever the batches' order and splits."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from solstice.sources.stores import upsert

T0 = dt.datetime(2025, 6, 1)
SCHEMA = "region_id string, utc_time timestamp, solar_mw double, published_at timestamp"

readings = st.lists(
    st.tuples(st.sampled_from(["r1", "r2"]), st.integers(0, 5), st.integers(-50, 500), st.integers(0, 3)),
    min_size=1, max_size=12,
)


def _rows(items):
    # Distinct publication instants per slot, so the latest publication is unambiguous.
    seen, out = set(), []
    for region, slot, mw, pub in items:
        if (region, slot, pub) in seen:
            continue
        seen.add((region, slot, pub))
        out.append((region, T0 + dt.timedelta(minutes=5 * slot), float(mw), T0 + dt.timedelta(days=1 + pub)))
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings, st.randoms(use_true_random=False))
def test_upsert_order_and_batching_do_not_matter(spark, items, rnd):
    rows = _rows(items)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    cut = rnd.randint(0, len(shuffled))
    a = tempfile.mkdtemp(prefix="solstice-prop-", dir="/tmp")
    b = tempfile.mkdtemp(prefix="solstice-prop-", dir="/tmp")
    keys, vals = ["region_id", "utc_time"], ["solar_mw"]
    upsert(spark.createDataFrame(rows, SCHEMA), f"{a}/s", keys, "published_at", vals)
    for part in (shuffled[:cut], shuffled[cut:]):
        if part:
            upsert(spark.createDataFrame(part, SCHEMA), f"{b}/s", keys, "published_at", vals)
    upsert(spark.createDataFrame(shuffled[:cut] or rows, SCHEMA), f"{b}/s", keys, "published_at", vals)  # a replay
    one = sorted(map(tuple, spark.read.parquet(f"{a}/s").collect()))
    two = sorted(map(tuple, spark.read.parquet(f"{b}/s").collect()))
    assert one == two
