"""Rendered report and alert lines read back to the values they print, in the stated layout."""

import datetime as dt
import re

import pytest

from tests.conftest import data_root
from tidemark.plans import market

SCALES = ["sf0.01", "odd"]
TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.(\d{3}|\d{6}))?)?$")
PLAIN = re.compile(r"^-?\d+\.\d+$")
SCI = re.compile(r"^-?\d\.\d+E-?\d+$")


def _check_double(text, value):
    if value is None:
        assert text == "null"
        return
    if value != value:
        assert text == "NaN"
        return
    if value in (float("inf"), float("-inf")):
        assert text == ("Infinity" if value > 0 else "-Infinity")
        return
    assert float(text) == value
    magnitude = abs(value)
    if value == 0 or 1e-3 <= magnitude < 1e7:
        assert PLAIN.match(text), text
    else:
        assert SCI.match(text), text
    digits = text.split("E")[0].replace("-", "").replace(".", "").strip("0")
    # Shortest: Python's repr is the shortest round-trip form, so no more digits than it.
    assert len(digits) <= len(repr(value).split("e")[0].replace("-", "").replace(".", "").strip("0")) or text.endswith(".0")


def _check_ts(text, value):
    assert TS.match(text), text
    micros = value.microsecond
    if micros == 0 and value.second == 0:
        assert len(text) == 16
    elif micros == 0:
        assert len(text) == 19
    elif micros % 1000 == 0:
        assert len(text) == 23
    else:
        assert len(text) == 26
    parsed = dt.datetime.fromisoformat(text)
    assert parsed == value.replace(tzinfo=None)


@pytest.mark.parametrize("scale", SCALES)
def test_report_lines_read_back(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    report = {(r.stock, r.window_start): r for r in market.stock_minute_report(spark, data_dir).collect()}
    lines = market.stock_report_lines(spark, data_dir).collect()
    assert len(lines) == len(report)
    for row in lines:
        r = report[(row.stock, row.window_start)]
        parts = row.line.split("\t")
        assert len(parts) == 7
        head = parts[0]
        cut = head.index("-", 16)
        _check_ts(head[:cut], r.first_ts.astimezone(dt.timezone.utc))
        _check_ts(head[cut + 1 :], r.last_ts.astimezone(dt.timezone.utc))
        _check_double(parts[1], r.max_price)
        _check_double(parts[2], r.min_price)
        assert parts[3] == ("null" if r.max_volume is None else str(r.max_volume))
        assert parts[4] == ("null" if r.min_volume is None else str(r.min_volume))
        _check_double(parts[5], r.price_change)
        _check_double(parts[6], r.volume_change)


@pytest.mark.parametrize("scale", SCALES)
def test_alert_lines_read_back(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    alerts = {(r.stock, r.window_start): r for r in market.large_move_alerts(spark, data_dir).collect()}
    lines = market.alert_lines(spark, data_dir).collect()
    assert len(lines) == len(alerts) > 0
    pattern = re.compile(r"^Large Change Detected of (\S+) \((\S+) - (\S+)\) at (\S+)$")
    for row in lines:
        a = alerts[(row.stock, row.window_start)]
        m = pattern.match(row.line)
        assert m, row.line
        _check_double(m.group(1), a.change)
        _check_double(m.group(2), a.previous_max)
        _check_double(m.group(3), a.current_max)
        _check_ts(m.group(4), a.ts.astimezone(dt.timezone.utc))
