"""Plain-Python statements of the reading, decoding and heat rules.

They process rows one at a time with the standard ``json`` module and serve
as an independent brute-force check of the Spark jobs on small tables.
"""

import json
import math
import re

KEYS = ["TEMP_MED", "TEMP_MIN", "TEMP_MAX", "UMID_MED", "DT_MEDICAO", "DC_NOME"]
NUM = re.compile(r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$")


def _no_constants(x):
    raise ValueError(x)


def loads(text, pairs=False):
    hook = (lambda p: p) if pairs else (lambda p: dict(p))
    return json.loads(text, parse_constant=_no_constants, object_pairs_hook=hook)


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def number(t):
    if t is None:
        return None
    m = NUM.match(t)
    if not m:
        return None
    v = float(m.group(1))
    return v if math.isfinite(v) else None


def round2(x):
    return float("%.2f" % x) + 0.0


def heat_index(mean, rh, mode="compat"):
    if mean is None or rh is None:
        return None
    t = mean * 9 / 5 + 32
    r = rh
    s = 1.1 * t - 10.3 + 0.047 * r
    if s < 80:
        v = s
    else:
        p = (-42.379 + 2.04901523 * t + 10.14333127 * r + -0.22475541 * t * r + -6.83783e-03 * (t * t)
             + -5.481717e-02 * (r * r) + 1.22874e-03 * (t * t) * r + 8.5282e-04 * t * (r * r)
             + -1.99e-06 * (t * t) * (r * r))
        if 80 <= t <= 112 and r <= 13:
            v = p - (3.25 - 0.25 * r) * math.sqrt((17 - abs(t - 95)) / 17)
        elif 80 <= t <= 87 and r > 85:
            v = p + 0.02 * (r - 85) * ((87 * t) if mode == "compat" else (87 - t))
        else:
            v = p
    return round2((v - 32) * 5 / 9)


def alert(h, mode="compat"):
    if h is None or h != h:
        return "N/A"
    if h <= 27:
        return "NORMAL"
    if mode == "compat":
        if 27.1 <= h <= 32:
            return "CAUTELA"
        if 32.1 <= h <= 41:
            return "CAUTELA EXTREMA"
        if 41.1 <= h <= 54:
            return "PERIGO"
        return "PERIGO EXTREMO" if h > 54 else "N/A"
    if h <= 32:
        return "CAUTELA"
    if h <= 41:
        return "CAUTELA EXTREMA"
    return "PERIGO" if h <= 54 else "PERIGO EXTREMO"


def first_readings(fetch_rows):
    """{(station_code, request_day): (fetch_id, six texts)} from daily_fetches rows."""
    best = {}
    for r in fetch_rows:
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            o = loads(r["body"])
        except ValueError:
            continue
        if not isinstance(o, list) or not o or not isinstance(o[0], dict):
            continue
        k = (r["station_code"], r["request_day"])
        if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k][0]["fetched_at"], best[k][0]["fetch_id"]):
            best[k] = (r, o[0])
    return {k: (r["fetch_id"], *[text(e.get(x)) for x in KEYS]) for k, (r, e) in best.items()}


def heat_of(texts, mode="compat"):
    """(mean after imputation, imputed, index, alert) of (mean, min, max, humidity) texts."""
    mean_t, mn, mx, hum = texts
    mean, lo, hi = number(mean_t), number(mn), number(mx)
    imputed = mean_t is None and lo is not None and hi is not None
    if imputed:
        mean = round2((hi + lo) / 2)
    h = heat_index(mean, number(hum), mode)
    return mean, imputed, h, alert(h, mode)


def decode(data):
    """(error, station_code, fields dict or None) of one record text."""
    try:
        o = loads(data, pairs=True)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(o, list) or (o and not isinstance(o[0], tuple)):
        return "bad_envelope", None, None
    if not o:
        return "bad_envelope", None, None
    code, val = o[0]
    if not (isinstance(val, list) and (not val or isinstance(val[0], tuple))):
        return "bad_envelope", code, None
    fields = dict(val)
    if any(k not in fields for k in KEYS[:4]):
        return "missing_field", code, None
    return None, code, fields
