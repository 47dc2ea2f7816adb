"""The nine-row golden region and its edge cases."""

import math

import pytest
from conftest import GOLDEN_ROWS, golden_frame

from cellcast import columns as C
from cellcast.operators import group_stats
from cellcast.plans.training_table import training_table
from cellcast.sources.observations import observations

EXPECTED = {
    # row: (level, ext_apt, ext_mtr, ext_hd, ext_tm, ext_day, tm_alpha, day_alpha, mean, max)
    4: (4, 30, 35, 34.1667, 30, 35, 4.5, 3.5, 4, 8),
    5: (1, 30, 35, 35, 35, 35, 2, 2, 4, 8),
    6: (3, 30, 35, 33.3333, 25, 35, 7, 5, 4, 8),
    8: (5, 30, 33.3333, 32.7778, 30, 33.3333, 3, 2.3333, 2.6667, 5.3333),
    7: (2, 30, 35, 33.3333, 25, 35, 7, 5, 4, 8),
}
FEATURES = list(C.BETA.table_features) + list(C.ALPHA.table_features)


def _key(row_no):
    de, tm, _, cell, *_ = GOLDEN_ROWS[row_no - 1]
    return (de, tm, cell)


def _table(spark, rows=None, **kw):
    out = training_table(observations(golden_frame(spark, rows)), **kw).collect()
    return {(r[C.DATE], r[C.SLOT], r[C.CELL]): r for r in out}, out


def test_golden_features_and_levels(spark):
    by_key, rows = _table(spark)
    assert len(rows) == 5
    assert _key(9) not in by_key  # its district has no history
    for row_no, (level, *values) in EXPECTED.items():
        r = by_key[_key(row_no)]
        assert r[C.BETA.level_column] == level
        assert r[C.ALPHA.level_column] == level
        for f, want in zip(FEATURES, values):
            assert r[f] == pytest.approx(want, abs=5e-5), (row_no, f)


def test_leak_and_averaged_maximum(spark):
    by_key, _ = _table(spark)
    assert by_key[_key(5)]["ext_tm_scr"] == pytest.approx(35.0)
    assert by_key[_key(8)]["mtr_alpha_max"] == pytest.approx(16 / 3)


def _edit(row_no, **changes):
    rows = [list(r) for r in GOLDEN_ROWS]
    names = ["de", "tm", "day", "cell", "admd", "hd", "atp", "scr", "cnt"]
    for k, v in changes.items():
        rows[row_no - 1][names.index(k)] = v
    return [tuple(r) for r in rows]


def test_null_humidity_stays_at_level_one(spark):
    by_key, _ = _table(spark, _edit(1, hd=None))
    r = by_key[_key(5)]
    assert r["beta_level"] == 1
    assert r["ext_hd_scr"] == -1


def test_null_temperature_moves_beta_only(spark):
    by_key, _ = _table(spark, _edit(1, atp=None))
    r = by_key[_key(5)]
    assert r["beta_level"] == 4
    assert r["alpha_level"] == 1


def test_minus_one_probe_mean_is_a_miss(spark):
    rows = _edit(1, scr=-1.0)
    rows = [list(r) for r in rows]
    rows[1][7] = -1.0
    rows[4][7] = -1.0
    by_key, _ = _table(spark, [tuple(r) for r in rows])
    for row_no in (4, 5, 6, 7):
        assert by_key[_key(row_no)]["beta_level"] == 5


def test_null_label_becomes_minus_one(spark):
    by_key, _ = _table(spark, _edit(6, scr=None))
    assert by_key[_key(6)][C.SCORE] == -1


def test_null_sentinel_keeps_nulls(spark):
    by_key, _ = _table(spark, _edit(6, scr=None), sentinel=None)
    assert by_key[_key(6)][C.SCORE] is None


def test_repeated_key_fans_out(spark):
    rows = GOLDEN_ROWS + [GOLDEN_ROWS[4]]
    _, out = _table(spark, rows)
    assert sum(1 for r in out if (r[C.DATE], r[C.SLOT], r[C.CELL]) == _key(5)) == 4


def test_two_rows_have_no_history(spark):
    _, out = _table(spark, GOLDEN_ROWS[:2])
    assert out == []


def test_alpha_rate_rounds_the_scaled_ratio(spark):
    rows = [("20240101", 1, "Mon", 1, 10, 40.0, 5.0, 1.0, 23),
            ("20240102", 1, "Tue", 1, 10, 40.0, 5.0, 1.0, 40)]
    out = group_stats.ratio_to_group_max(observations(golden_frame(spark, rows))).collect()
    rates = sorted(r["alpha_rate"] for r in out)
    assert rates == [0.57, 1.0]


def test_golden_alpha_rate(spark):
    out = group_stats.group_stat_features(observations(golden_frame(spark))).collect()
    rates = {(r[C.DATE], r[C.SLOT], r[C.CELL]): r["alpha_rate"] for r in out}
    expected = [0.12, 1.0, None, 0.5, 0.38, 0.25, 0.75, 1.0, 1.0]
    for row, want in zip(GOLDEN_ROWS, expected):
        got = rates[(row[0], row[1], row[3])]
        if want is None:
            assert got is None
        else:
            assert math.isclose(got, want)
