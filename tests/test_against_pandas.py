"""Cleaning jobs against independent pandas versions of the same rules (brute force, one process)."""

import datetime as dt
import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from sparkprep.jobs import cleaning

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
LAYOUTS = [(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)), (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 2, 1)),
           (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 1, 2)), (r"^([0-9]{4})([0-9]{2})([0-9]{2})$", (1, 2, 3)),
           (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", (3, 2, 1)), (r"^([0-9]{4})\.([0-9]{1,2})\.([0-9]{1,2})$", (1, 2, 3))]
PROTECTED = ["MD", "PhD", "MBA", "BSc", "MSc", "Dr.", "Prof.", "USA", "UK", "UAE", "USSR", "CEO", "CFO", "CTO",
             "HR", "IT", "PR"]
SYN = {"male": "Male", "m": "Male", "female": "Female", "f": "Female", "india": "India", "ind": "India",
       "usa": "USA", "us": "USA", "u.s.a": "USA"}


def load(sf_dir, name):
    return pq.read_table(os.path.join(sf_dir, f"{name}.parquet")).to_pandas().sort_values("row_id") \
        .reset_index(drop=True)


def got(spark, sf_dir, name):
    return getattr(cleaning, name)(spark, sf_dir).toPandas().sort_values("row_id").reset_index(drop=True)


def same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if isinstance(a, float) and isinstance(b, (int, float)):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a))
    if isinstance(a, (pd.Timestamp, dt.datetime)) and isinstance(b, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames(expected: pd.DataFrame, actual: pd.DataFrame):
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    for c in expected.columns:
        bad = [(i, e, g) for i, (e, g) in enumerate(zip(expected[c].tolist(), actual[c].tolist())) if not same(e, g)]
        assert not bad, (c, bad[:3])


def text_cols(df):
    return [c for c in df.columns if c != "row_id" and df[c].dtype == object]


def num_cols(df):
    return [c for c in df.columns if c != "row_id" and df[c].dtype.kind in "if"]


def parse_date(v, layout):
    pattern, (yi, mi, di) = LAYOUTS[layout]
    m = re.match(pattern, v) if isinstance(v, str) else None
    if not m:
        return None
    try:
        return dt.datetime(int(m.group(yi)), int(m.group(mi)), int(m.group(di)))
    except ValueError:
        return None


def title(v):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), v)


def test_impute_missing_live(spark, sf001):
    df = load(sf001, "invoice_ledger")
    exp = df.copy()
    gaps = [c for c in df.columns if c != "row_id" and df[c].isna().any()]
    for c in gaps:
        exp[f"{c}_was_missing"] = df[c].isna()
    for c in gaps:
        if df[c].dtype.kind in "if":
            exp[c] = df[c].astype(float).fillna(df[c].median())
        elif df[c].dtype == object:
            exp[c] = df[c].fillna("Unknown")
    assert_frames(exp, got(spark, sf001, "impute_missing_live"))


def test_impute_missing_alt(spark, sf001):
    df = load(sf001, "invoice_ledger")
    exp = df.copy()
    for c in df.columns:
        if c == "row_id" or not df[c].isna().any():
            continue
        if df[c].dtype.kind in "if":
            exp[c] = df[c].astype(float).fillna(df[c].median())
        elif df[c].dtype == object:
            counts = df[c].value_counts()
            best = sorted(counts[counts == counts.max()].index)[0] if len(counts) else "Unknown"
            exp[c] = df[c].fillna(best)
        elif str(df[c].dtype).startswith("datetime"):
            exp[c] = df[c].ffill().bfill()
    assert_frames(exp, got(spark, sf001, "impute_missing_alt"))


def test_impute_mode(spark, sf001):
    df = load(sf001, "score_sheets")
    exp = df.copy()
    for c in text_cols(df):
        counts = df[c].value_counts()
        exp[c] = df[c].fillna(sorted(counts[counts == counts.max()].index)[0] if len(counts) else "Unknown")
    assert_frames(exp, got(spark, sf001, "impute_mode"))


def test_strip_and_types(spark, sf001):
    df = load(sf001, "invoice_ledger")
    exp = df.copy()
    for c in text_cols(df):
        first = df[c].dropna().head(100)
        if first.str.contains(r"[$£€,]").any():
            exp[c] = df[c].str.replace(r"[$£€,]", "", regex=True)
    assert_frames(exp, got(spark, sf001, "strip_currency"))

    typed = df.copy()
    for c in text_cols(df):
        nn = df[c].dropna()
        first = nn.head(100)
        stripped = df[c].str.replace(r"[$£€,]", "", regex=True) if first.str.contains(r"[$£€,]").any() else df[c]
        ok = stripped.dropna().map(lambda v: bool(DECIMAL.match(v.strip())))
        if len(nn) and ok.sum() / len(nn) >= 0.5:
            ints = stripped.dropna().map(lambda v: bool(re.match(r"^[+-]?[0-9]+$", v.strip())))
            vals = stripped.map(lambda v: float(v.strip()) if isinstance(v, str) and DECIMAL.match(v.strip())
                                else None)
            typed[c] = vals.astype("Int64") if ints.all() and len(nn) == len(df) else vals.astype(float)
            continue
        distinct = set(nn)
        if 1 <= len(distinct) <= 10 and all(v.lower() in {"yes", "true", "1", "y", "no", "false", "0", "n"}
                                           for v in distinct):
            typed[c] = df[c].map(lambda v: None if v is None else v.lower() in {"yes", "true", "1", "y"})
            continue
        for layout in range(len(LAYOUTS)):
            parsed = df[c].map(lambda v: parse_date(v, layout))
            if len(nn) and parsed.notna().sum() / len(nn) >= 0.5:
                typed[c] = parsed
                break
    assert_frames(typed, got(spark, sf001, "correct_types"))


def test_text_steps(spark, sf001):
    cases = load(sf001, "case_filings")
    trimmed = cases.copy()
    for c in text_cols(cases):
        trimmed[c] = cases[c].map(lambda v: v.strip() if isinstance(v, str) else v)
    assert_frames(trimmed, got(spark, sf001, "trim_text"))
    titled = trimmed.copy()
    for c in text_cols(cases):
        vals = trimmed[c].dropna()
        if vals.nunique() <= 50 and not any(p in v for v in vals for p in PROTECTED):
            titled[c] = trimmed[c].map(lambda v: title(v) if isinstance(v, str) else v)
    assert_frames(titled, got(spark, sf001, "title_case"))

    inv = load(sf001, "invoice_ledger")
    mapped = inv.copy()
    for c in text_cols(inv):
        if inv[c].dropna().map(str.strip).nunique() <= 50:
            mapped[c] = inv[c].map(lambda v: SYN.get(v.strip().lower(), v) if isinstance(v, str) else v)
    assert_frames(mapped, got(spark, sf001, "map_synonyms"))


def test_outliers_and_bins(spark, sf001):
    df = load(sf001, "case_filings")
    capped = df.copy()
    for c in num_cols(df):
        s = df[c].astype(float)
        if s.notna().sum() >= 10:
            q1, q3 = s.quantile(0.25), s.quantile(0.75)
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            s = s.where(~(s < lo), lo).where(~(s > hi), hi)
        capped[c] = s
    assert_frames(capped, got(spark, sf001, "cap_outliers"))

    binned = df.copy()
    labels = ["Very Low", "Low", "Medium", "High", "Very High"]
    for c in num_cols(df):
        s = df[c].astype(float)
        if s.nunique() > 10:
            e = [s.quantile(p) for p in (0, 0.2, 0.4, 0.6, 0.8, 1.0)]
            if len(set(e)) == 6:
                binned[f"{c}_category"] = pd.cut(s, e, labels=labels, include_lowest=True).astype(object) \
                    .where(s.notna(), None)
    assert_frames(binned, got(spark, sf001, "quantile_bins"))


def test_reports(spark, sf001):
    df = load(sf001, "case_filings")
    rep = cleaning.missing_report(spark, sf001).toPandas().set_index("column")
    for c in [c for c in df.columns if c != "row_id"]:
        n = int(df[c].isna().sum())
        if not n:
            assert c not in rep.index
            continue
        assert rep.loc[c, "missing_count"] == n
        assert rep.loc[c, "missing_percentage"] == pytest.approx(round(100 * n / len(df), 2))
        if df[c].dtype.kind in "if":
            assert rep.loc[c, "fill_value"] == repr(float(df[c].median()))

    kinds = cleaning.mixed_type_audit(spark, sf001).toPandas().set_index("column")["kinds"]
    inv = load(sf001, "invoice_ledger")
    for c in text_cols(inv):
        def kind(v):
            t = v.strip()
            if DECIMAL.match(t):
                return "number"
            if t.lower() in ("true", "false", "yes", "no"):
                return "boolean"
            if any(parse_date(t, k) for k in range(len(LAYOUTS))):
                return "date"
            return "text"
        found = sorted({kind(v) for v in inv[c].dropna()})
        if len(found) > 1:
            assert list(kinds[c]) == found, c
        else:
            assert c not in kinds.index


def test_preview_blank(spark, sf001):
    df = load(sf001, "invoice_ledger").head(10)
    out = cleaning.preview_rows_blank(spark, sf001).toPandas()
    out = out.iloc[out["row_id"].astype(int).argsort()].reset_index(drop=True)

    def show(v, kind):
        if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
            return ""
        if kind == "f":
            return repr(float(v))
        if kind == "M":
            ts = pd.Timestamp(v)
            return ts.strftime("%Y-%m-%d %H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")
        if kind in "iu":
            return str(int(v))
        return v
    for c in df.columns:
        kind = df[c].dtype.kind
        if c in ("invoice_no", "cust_code") and kind == "f":
            kind = "i"
        assert [show(v, kind) for v in df[c].tolist()] == out[c].tolist(), c


def test_date_parts_and_order(spark, sf001):
    inv = load(sf001, "invoice_ledger")
    start = inv["start_date"].map(lambda v: parse_date(v, 1))
    end = inv["end_date"]
    violations = int(sum(1 for s, e in zip(start, end) if s is not None and not pd.isna(e) and s > e))
    rows = cleaning.date_order_audit(spark, sf001).collect()
    assert [(r[0], r[1], r[2]) for r in rows] == ([("start_date", "end_date", violations)] if violations else [])


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]


def date_like(v):
    if any(parse_date(v, k) for k in range(len(LAYOUTS))):
        return True
    m = re.match(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$", v)
    if m:
        try:
            dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), int(m[7] or 0))
            return True
        except ValueError:
            return False
    low = v.lower()
    for pattern, (d_i, m_i, y_i) in ((r"^([0-9]{1,2}) ([a-z]+) ([0-9]{4})$", (1, 2, 3)),
                                     (r"^([a-z]+) ([0-9]{1,2}),? ([0-9]{4})$", (2, 1, 3))):
        m = re.match(pattern, low)
        if m and m[m_i] in MONTHS:
            try:
                dt.datetime(int(m[y_i]), MONTHS.index(m[m_i]) + 1, int(m[d_i]))
                return True
            except ValueError:
                return False
    return False


def test_date_likeness(spark, sf001):
    df = load(sf001, "case_filings")
    rows = {r["column"]: r for r in cleaning.date_likeness(spark, sf001).collect()}
    for c in text_cols(df):
        vals = df[c].dropna()
        hits = int(vals.map(date_like).sum())
        assert (rows[c]["non_null"], rows[c]["date_like"]) == (len(vals), hits), c


def detect(series: pd.Series, n_rows: int) -> str:
    vals = series.dropna()
    if not len(vals):
        return "empty"
    text = vals.map(lambda v: str(int(v)) if isinstance(v, int) else str(v)).str.lower()
    if text.isin(["true", "false", "yes", "no", "y", "n", "1", "0"]).sum() / len(text) > 0.8:
        return "boolean"
    if text.map(lambda v: bool(DECIMAL.match(v.strip()))).all():
        return "numeric"
    if text.map(date_like).sum() / len(text) > 0.8:
        return "date"
    if vals.nunique() / n_rows < 0.05:
        return "categorical"
    return "text"


def test_detect_and_profile(spark, sf001):
    df = pq.read_table(os.path.join(sf001, "score_sheets.parquet")).to_pandas(integer_object_nulls=True)
    kinds = {r[0]: r[1] for r in cleaning.detect_column_types(spark, sf001).collect()}
    expected = {c: detect(df[c], len(df)) for c in df.columns if c != "row_id"}
    assert kinds == expected
    prof = {r["column"]: r for r in cleaning.column_profile_report(spark, sf001).collect()}
    for pos, c in enumerate([c for c in df.columns if c != "row_id"], start=1):
        r = prof[c]
        miss = int(df[c].isna().sum())
        assert (r["position"], r["detected_type"], r["non_null"], r["missing_count"], r["distinct_values"]) == \
            (pos, expected[c], len(df) - miss, miss, df[c].dropna().nunique()), c
        assert r["missing_percentage"] == pytest.approx(round(100 * miss / len(df), 2))


def test_standardization_report(spark, sf001):
    inv = load(sf001, "invoice_ledger")
    rep = {r["column"]: r for r in cleaning.standardization_report(spark, sf001).collect()}
    for c in text_cols(inv):
        raw = inv[c].dropna()
        trimmed = raw.map(str.strip)
        small = trimmed.nunique() <= 50
        after = trimmed
        if small and not any(p in v for v in trimmed for p in PROTECTED):
            after = after.map(title)
        if small:
            after = after.map(lambda v: SYN.get(v.strip().lower(), v))
        assert (rep[c]["unique_values_before"], rep[c]["unique_values_after"]) == (raw.nunique(), after.nunique()), c


def test_bins_ranges_and_approximations(spark, sf001):
    df = load(sf001, "case_filings")
    ranges = cleaning.bin_ranges(spark, sf001).toPandas()
    approx_bins = cleaning.approx_quantile_bins(spark, sf001).toPandas()
    fences = cleaning.approx_outlier_fences(spark, sf001).toPandas().set_index("column")
    medians = cleaning.approx_median_impute(spark, sf001).toPandas().set_index("column")
    for c in num_cols(df):
        s = df[c].astype(float).dropna()
        if s.nunique() > 10:
            e = [s.quantile(p) for p in (0, 0.2, 0.4, 0.6, 0.8, 1.0)]
            got_e = ranges[ranges["column"] == c]
            if len(set(e)) == 6:
                assert got_e["min_edge"].tolist() == pytest.approx(e[:5])
                assert got_e["range_text"].tolist()[0] == f"{e[0]:.2f} to {e[1]:.2f}"
            rows = approx_bins[approx_bins["column"] == c]
            if len(rows):
                edges = rows["min_edge"].tolist() + [rows["max_edge"].tolist()[-1]]
                assert edges[0] == s.min() and edges[-1] == s.max()
                for k in range(1, 5):
                    assert s.quantile(0.2 * k - 0.01) <= edges[k] <= s.quantile(0.2 * k + 0.01)
                assert rows["value_count"].sum() == len(s)
        if len(s) >= 10:
            q1, q3 = fences.loc[c, "q1"], fences.loc[c, "q3"]
            assert s.quantile(0.24) <= q1 <= s.quantile(0.26) and s.quantile(0.74) <= q3 <= s.quantile(0.76)
            lo, hi = fences.loc[c, "lower_bound"], fences.loc[c, "upper_bound"]
            assert fences.loc[c, "outlier_count"] == int(((s < lo) | (s > hi)).sum())
        if df[c].isna().any():
            assert medians.loc[c, "missing_count"] == int(df[c].isna().sum())
            assert s.quantile(0.49) <= medians.loc[c, "fill_value"] <= s.quantile(0.51)


def test_summary_and_exports(spark, sf001):
    inv = load(sf001, "invoice_ledger")
    from sparkprep.jobs import pipelines
    summary = pipelines.cleaned_result_summary(spark, sf001).first()
    distinct = len(inv.drop(columns="row_id").astype(str).drop_duplicates())
    assert (summary["original_rows"], summary["original_columns"], summary["cleaned_rows"]) == \
        (len(inv), 12, distinct)
    assert summary["rows_removed"] == len(inv) - distinct
    assert summary["columns_added"] == summary["cleaned_columns"] - 12

    back = pipelines.export_cleaned_csv(spark, sf001).toPandas()
    want = inv.drop(columns="row_id").map(lambda v: None if v == "" else v)
    key = list(want.columns)
    def norm(d):
        return sorted(map(repr, d.astype(object).where(d.notna(), None).itertuples(index=False)))
    assert norm(back[key]) == norm(want[key])

    import json
    cases = load(sf001, "case_filings")
    recs = pipelines.export_json_records(spark, sf001).toPandas()
    assert len(recs) == len(cases)
    first = json.loads(recs.sort_values("row_id")["json"].iloc[0])
    assert list(first) == list(cases.columns)


def test_json_records_round_trip(spark, sf001):
    import json
    from sparkprep.jobs import pipelines
    cases = load(sf001, "case_filings")
    recs = pipelines.export_json_records(spark, sf001).toPandas().sort_values("row_id").reset_index(drop=True)
    assert recs["row_id"].tolist() == cases["row_id"].tolist()
    for (_, row), text in zip(cases.iterrows(), recs["json"]):
        obj = json.loads(text)
        assert list(obj) == list(cases.columns)
        for c in cases.columns:
            v = row[c]
            want = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
            assert same(want, obj[c]), (c, want, obj[c])
