"""Data profiling of raw outage files.

Table-scale checks that justify the cleaning rules: layouts and keys,
duplicates, denominators, comparability of the two layouts, categorical
frequencies, durations and municipality codes. Every profile is a handful of
aggregations over the whole file; lists inside a result are top-k by design.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridpulse.functions.columns import minute_boundaries, mode_larger, period_of, round_half_up
from gridpulse.functions.quantiles import exact_quantiles
from gridpulse.functions.sketch import sketch_quantiles
from gridpulse.settings import NOT_EXCLUDED_REASON
from gridpulse.sources.raw import RawFile

# Raw column of each role, by layout.
RAW_ROLES = {
    "legacy": {
        "utility": "numcpfcnpj", "unit": "ideconjuntounidadeconsumidora", "code": "numordeminterrupcao",
        "feeder": "dscalimentadorsubestacao", "affected": "numunidadeconsumidora", "active": "numconsumidorconjunto",
    },
    "new": {
        "utility": "numcnpjdistribuidora", "unit": "codconjunidadeconsumidora", "code": "codinterrupcao",
        "feeder": "codalimentador", "affected": "qtdconsumidoresafetados", "active": "qtdconsumidoresativos",
    },
}
START, END = "datiniciointerrupcao", "datfiminterrupcao"


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _role(f: RawFile, role: str):
    return F.col(RAW_ROLES[f.layout][role])


def _quantiles(df: DataFrame, value, probs: dict[str, float]) -> DataFrame:
    """One row of exact interpolated quantiles over all of ``df``, computed by
    narrowing passes so no task holds the whole column."""
    v = F.col(value) if isinstance(value, str) else value
    q = exact_quantiles(df.select(F.lit(1).alias("_all"), v.alias("_v")), ["_all"], "_v", probs)
    anchor = df.sparkSession.range(1).select(F.lit(1).alias("_all"))  # one row even with no values
    return anchor.join(q, on="_all", how="left").drop("_all", "n")


def _start_month(c):
    return F.make_date(F.year(c), F.month(c), F.lit(1))


# ----------------------------------------------------------------- layouts and keys

def source_profile(files: list[RawFile]) -> DataFrame:
    """Per file: rows, distinct units, utilities and start months, time range,
    reporting-period range (new layout) and the columns of its layout only."""
    cols = {f.name: {c.lower() for c in f.raw.columns} for f in files}
    out = []
    for f in files:
        others = set().union(*[cols[g.name] for g in files if g.layout != f.layout]) if any(
            g.layout != f.layout for g in files) else set()
        own = sorted(cols[f.name] - others)
        start = F.col(START)
        if f.layout == "new":
            per = period_of("anocompetencia", "mescompetencia")
            first_p, last_p = F.min(per).cast("int"), F.max(per).cast("int")
        else:
            first_p = last_p = F.lit(None).cast("int")
        out.append(f.raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(_role(f, "unit")).alias("units"),
            F.count_distinct(_role(f, "utility")).alias("utilities"),
            F.count_distinct(_start_month(start)).alias("start_months"),
            F.min(start).cast("timestamp_ntz").alias("first_start"),
            F.max(start).cast("timestamp_ntz").alias("last_start"),
            first_p.alias("first_period"), last_p.alias("last_period"),
        ).select(F.lit(f.name).alias("source_file"), "*",
                 F.array(*[F.lit(c) for c in own]).cast("array<string>").alias("own_columns")))
    return _union(out)


def entity_overlap(left: RawFile, right: RawFile) -> DataFrame:
    """Distinct utilities, (utility, raw feeder) pairs and units per side, in both and in one."""
    def ent(f: RawFile, kind: str) -> DataFrame:
        if kind == "utility":
            return f.raw.select(_role(f, "utility").alias("a"), F.lit(None).cast("string").alias("b")).filter("a is not null").distinct()
        if kind == "unit":
            return f.raw.select(_role(f, "unit").alias("a"), F.lit(None).cast("string").alias("b")).filter("a is not null").distinct()
        return f.raw.select(_role(f, "utility").alias("a"), _role(f, "feeder").cast("string").alias("b")).distinct()

    out = []
    for kind in ("utility", "feeder", "unit"):
        l = ent(left, kind).withColumn("_l", F.lit(True))
        r = ent(right, kind).withColumnRenamed("a", "ra").withColumnRenamed("b", "rb").withColumn("_r", F.lit(True))
        j = l.join(r, (F.col("a").eqNullSafe(F.col("ra"))) & (F.col("b").eqNullSafe(F.col("rb"))), "full")
        out.append(j.agg(
            F.count_if(F.col("_l").isNotNull()).alias("left_count"),
            F.count_if(F.col("_r").isNotNull()).alias("right_count"),
            F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("both"),
            F.count_if(F.col("_l").isNotNull() & F.col("_r").isNull()).alias("only_left"),
            F.count_if(F.col("_r").isNotNull() & F.col("_l").isNull()).alias("only_right"),
        ).select(F.lit(kind).alias("entity"), "*"))
    return _union(out)


def key_candidates(files: list[RawFile]) -> DataFrame:
    """Rows against distinct tuples for candidate keys of new-layout files (NULL equal to NULL).

    Keys that extend one another are counted from the longest to the shortest, each from the
    distinct values of the one before, so no row is sent once per candidate.
    """
    nested = [("code_feeder_start", "feeder"), ("code_start", "start"), ("code", None)]  # what to leave out next
    names = ["code", "code_start", "code_feeder_start", "event_occurrence_code"]
    out = []
    for f in files:
        keys = {"utility": _role(f, "utility"), "code": _role(f, "code"), "start": F.col(START), "feeder": _role(f, "feeder")}
        left, counted = list(keys), {"rows": F.sum("rows")}
        level = f.raw.select(*[c.alias(k) for k, c in keys.items()], F.lit(1).alias("rows"))
        for name, dropped in nested:
            level = level.groupBy(*left).agg(*[c.alias(k) for k, c in counted.items()]).withColumn(name, F.lit(1))
            counted[name] = F.sum(name)
            left = [k for k in left if k != dropped]
        chain = level.agg(*[F.coalesce(c, F.lit(0)).alias(k) for k, c in counted.items()])
        events = f.raw.select(keys["utility"], "codevento", "codocorrencia", keys["code"]).distinct().agg(F.count(F.lit(1)).alias(names[3]))
        pairs = ", ".join(f"'{k}', `{k}`" for k in names)
        both = chain.crossJoin(events)  # one row each
        long = both.select("rows", F.expr(f"stack({len(names)}, {pairs}) as (candidate, distinct)"))
        out.append(long.select(
            F.lit(f.name).alias("source_file"), "candidate", "rows", "distinct",
            (F.col("rows") - F.col("distinct")).alias("repeated"),
            (F.col("rows") == F.col("distinct")).alias("unique"),
        ))
    return _union(out)


def _repeated_groups(f: RawFile, key_cols: list) -> DataFrame:
    """Rows of ``f`` in groups of more than one row sharing ``key_cols`` (NULL equal)."""
    keyed = f.raw.select("*", *[c.alias(f"_k{i}") for i, c in enumerate(key_cols)])
    names = [f"_k{i}" for i in range(len(key_cols))]
    groups = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    g = groups.select(*[F.col(n).alias("g" + n) for n in names])
    cond = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col("g" + n)) for n in names])
    return keyed.join(g, cond, "left_semi")


def duplicate_key_rows(files: list[RawFile]) -> DataFrame:
    """Rows in repeated (utility, code, start) groups per raw acronym of new-layout files."""
    out = []
    for f in files:
        key = [_role(f, "utility"), _role(f, "code"), F.col(START)]
        rows = _repeated_groups(f, key)
        out.append(rows.groupBy(F.col("sigagente").alias("utility_code")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("_k0", "_k1", "_k2")).alias("groups"),
        ).select(F.lit(f.name).alias("source_file"), "*"))
    return _union(out)


def duplicate_precision(files: list[RawFile]) -> DataFrame:
    """Ends with and without seconds inside repeated keys; rows the precision rule keeps and drops."""
    out = []
    for f in files:
        key = [_role(f, "utility"), _role(f, "code"), F.col(START)]
        end = F.col(END)
        inside = _repeated_groups(f, key).agg(
            F.count_if(end.isNotNull() & (F.second(end) == 0)).alias("whole_minute"),
            F.count_if(end.isNotNull() & (F.second(end) != 0)).alias("with_seconds"),
            F.count_if(end.isNull()).alias("no_end"),
            F.count(F.lit(1)).alias("in_groups"),
        )
        whole = f.raw.agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.struct(*key)).alias("kept"))
        out.append(inside.crossJoin(whole).select(  # two one-row aggregates
            F.lit(f.name).alias("source_file"), "whole_minute", "with_seconds", "no_end", "in_groups", "kept",
            (F.col("_rows") - F.col("kept")).alias("dropped"),
        ))
    return _union(out)


def key_multiplicity(f: RawFile) -> DataFrame:
    """How legacy outages split across rows sharing utility, code, start, unit and feeder."""
    key = [_role(f, "utility"), _role(f, "code"), F.col(START), _role(f, "unit"), _role(f, "feeder")]
    g = f.raw.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("n") == 1).alias("single_row_groups"),
        round_half_up(F.sum("n") / F.count(F.lit(1)), 2).alias("mean_rows"),
        F.max("n").alias("max_rows"),
    )


# ----------------------------------------------------------------- denominators

def affected_over_active(files: list[RawFile]) -> DataFrame:
    """Rows reporting more customers affected than served, per file."""
    out = []
    for f in files:
        a, s = _role(f, "affected"), _role(f, "active")
        out.append(f.raw.agg(
            F.count_if(a.isNotNull() & s.isNotNull() & (a > s)).alias("violations"),
            F.count(F.lit(1)).alias("rows"), F.max(a).alias("max_affected"), F.max(s).alias("max_active"),
        ).select(F.lit(f.name).alias("source_file"), "*"))
    return _union(out)


def _unit_month_rows(f: RawFile) -> DataFrame:
    return f.raw.filter(F.col(START).isNotNull()).select(
        _role(f, "unit").alias("unit_id"), _start_month(F.col(START)).alias("start_month"),
        _role(f, "active").alias("active"),
    )


def denominator_stability(files: list[RawFile]) -> DataFrame:
    """Per unit and start month: distinct served values, mode (ties larger), min, max."""
    out = []
    for f in files:
        rows = _unit_month_rows(f)
        stats = rows.groupBy("unit_id", "start_month").agg(
            F.count_distinct("active").alias("values"),
            F.min("active").alias("min_active"), F.max("active").alias("max_active"),
        )
        mode = mode_larger(rows, ["unit_id", "start_month"], "active", "mode")
        j = stats.join(mode, on=[stats["unit_id"].eqNullSafe(mode["unit_id"]), stats["start_month"] == mode["start_month"]], how="left")
        out.append(j.select(
            F.lit(f.name).alias("source_file"), stats["unit_id"], stats["start_month"], "values",
            F.col("mode").cast("long"), "min_active", "max_active", (F.col("values") > 1).alias("unstable"),
        ))
    return _union(out)


def denominator_spread(files: list[RawFile], top: int = 20) -> DataFrame:
    """Per file: quantiles of each unit's max/min served ratio and the widest units."""
    out = []
    for f in files:
        s = _role(f, "active")
        per = f.raw.filter(s > 0).groupBy(_role(f, "unit").alias("unit_id")).agg(
            F.min(s).alias("min_active"), F.max(s).alias("max_active"))
        per = per.withColumn("ratio", F.col("max_active") / F.col("min_active"))
        q = per.agg(
            F.count(F.lit(1)).alias("units"),
            round_half_up(F.max("ratio"), 2).alias("max_ratio"),
            F.count_if(F.col("ratio") > 3).alias("above_3x"),
        ).crossJoin(_quantiles(per, "ratio", {"_p50": 0.5, "_p95": 0.95, "_p99": 0.99}))  # one-row aggregates
        w = Window.orderBy(F.col("ratio").desc(), F.col("unit_id").asc())  # per-unit rows, top-k
        widest = (
            per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top)
            .agg(F.sort_array(F.collect_list(F.struct("_r", "unit_id", "min_active", "max_active", "ratio"))).alias("_w"))
            .select(F.transform("_w", lambda x: F.struct(x["unit_id"].alias("unit_id"), x["min_active"].alias("min_active"),
                                                         x["max_active"].alias("max_active"), x["ratio"].alias("ratio"))).alias("widest"))
        )
        out.append(q.crossJoin(widest).select(  # two one-row aggregates
            F.lit(f.name).alias("source_file"), "units",
            round_half_up(F.col("_p50"), 4).alias("p50"), round_half_up(F.col("_p95"), 4).alias("p95"),
            round_half_up(F.col("_p99"), 4).alias("p99"), "max_ratio", "above_3x", "widest",
        ))
    return _union(out)


def denominator_outlier_report(files: list[RawFile]) -> DataFrame:
    """Unit-months whose served mode is over 3x or under 1/3 of the unit's median."""
    out = []
    for f in files:
        rows = _unit_month_rows(f).filter(F.col("active") > 0)
        mode = mode_larger(rows, ["unit_id", "start_month"], "active", "active")
        w = Window.partitionBy("unit_id")  # one row per month of one unit
        m = mode.withColumn("median", F.percentile("active", F.lit(0.5)).over(w))
        flagged = m.filter((F.col("active") > 3 * F.col("median")) | (F.col("active") < F.col("median") / 3))
        out.append(flagged.select(
            F.lit(f.name).alias("source_file"), "unit_id", "start_month", F.col("active").cast("long"),
            F.col("median").cast("double"), round_half_up(F.col("active") / F.col("median"), 2).alias("ratio"),
        ))
    return _union(out)


# ----------------------------------------------------------------- eras

def era_unit_months(f: RawFile, era: str) -> DataFrame:
    """Per unit and start month straight from raw rows with a valid interval."""
    start, end = F.col(START), F.col(END)
    rows = f.raw.filter(start.isNotNull() & end.isNotNull() & (end >= start)).select(
        _role(f, "unit").alias("unit_id"), _start_month(start).alias("start_month"),
        (_role(f, "affected").cast("long") * minute_boundaries(start, end)).alias("_am"),
        _role(f, "active").alias("active"),
    )
    vol = rows.groupBy("unit_id", "start_month").agg(
        F.count(F.lit(1)).alias("events"), (F.sum("_am") / F.lit(60.0)).alias("customer_hours"))
    mode = mode_larger(rows, ["unit_id", "start_month"], "active", "active")
    j = vol.join(mode, on=[vol["unit_id"].eqNullSafe(mode["unit_id"]), vol["start_month"] == mode["start_month"]], how="left")
    return j.select(F.lit(era).alias("era"), vol["unit_id"], vol["start_month"], "events", "customer_hours", "active")


def era_series(old: RawFile, new: RawFile) -> DataFrame:
    """Per era and start month: units, median events and median approximate DEC."""
    um = era_unit_months(old, "old").unionByName(era_unit_months(new, "new"))
    dec = F.when(F.col("active") > 0, F.col("customer_hours") / F.col("active"))
    return um.groupBy("era", "start_month").agg(
        F.count(F.lit(1)).alias("units"),
        round_half_up(F.percentile("events", F.lit(0.5)), 1).alias("median_events"),
        round_half_up(F.percentile(dec, F.lit(0.5)), 4).alias("median_dec"),
    )


def era_comparability(old: RawFile, new: RawFile, old_year: int = 2025, max_month: int = 7) -> DataFrame:
    """Pairs the same unit and calendar month across eras; median ratios of events and customer-hours."""
    o = era_unit_months(old, "old").filter(F.year("start_month") == old_year)
    n = era_unit_months(new, "new")
    o = o.select("unit_id", F.month("start_month").alias("m"), F.col("events").alias("oe"), F.col("customer_hours").alias("oh"))
    n = n.select("unit_id", F.month("start_month").alias("m"), F.col("events").alias("ne"), F.col("customer_hours").alias("nh"))
    j = o.join(n, on=["unit_id", "m"], how="inner").filter(F.col("m").between(1, max_month))
    ev = _quantiles(j, F.when(F.col("oe") != 0, F.col("ne") / F.col("oe")), {"_e": 0.5})
    hr = _quantiles(j, F.when(F.col("oh") != 0, F.col("nh") / F.col("oh")), {"_h": 0.5})
    pairs = j.agg(F.count(F.lit(1)).alias("pairs"))
    return pairs.crossJoin(ev).crossJoin(hr).select(  # one-row aggregates
        "pairs", round_half_up("_e", 3).alias("events_ratio"), round_half_up("_h", 3).alias("hours_ratio"))


def indicator_quantiles(new: RawFile) -> DataFrame:
    """Median, 90th and 99th percentiles and maximum of new-era monthly approximate DEC."""
    um = era_unit_months(new, "new").filter(F.col("active") > 0)
    dec = F.col("customer_hours") / F.col("active")
    q = _quantiles(um, dec, {"_p50": 0.5, "_p90": 0.9, "_p99": 0.99})
    stats = um.agg(round_half_up(F.max(dec), 2).alias("max_dec"), F.count(F.lit(1)).alias("unit_months"))
    return stats.crossJoin(q).select(  # one-row aggregates
        round_half_up("_p50", 3).alias("p50"), round_half_up("_p90", 3).alias("p90"),
        round_half_up("_p99", 3).alias("p99"), "max_dec", "unit_months",
    )


def coverage_profile(old: RawFile, new: RawFile) -> DataFrame:
    """Units per era and start month as a percentage of the fullest month of either era."""
    um = era_unit_months(old, "old").unionByName(era_unit_months(new, "new"))
    per = um.groupBy("era", "start_month").agg(F.count(F.lit(1)).alias("units"))
    w = Window.partitionBy()  # one row per era and month
    return per.select("era", "start_month", "units",
                      round_half_up(100 * F.col("units") / F.max("units").over(w), 1).alias("pct"))


# ----------------------------------------------------------------- categories and causes

def value_frequencies(f: RawFile, column: str) -> DataFrame:
    """Count, share and rank of each stored value of one column, NULL included."""
    v = F.col(column.lower()).cast("string")
    per = f.raw.groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    w_all = Window.partitionBy()  # one row per distinct value
    w = Window.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    return per.select(
        F.lit(f.name).alias("source_file"), F.lit(column.lower()).alias("column_name"), "value", "n",
        round_half_up(100 * F.col("n") / F.sum("n").over(w_all), 2).alias("pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def exclusion_rates(files: list[RawFile]) -> DataFrame:
    """Excluded share overall and the spread of per-unit exclusion rates, per new-layout file."""
    out = []
    for f in files:
        reason = F.col("dscmotivoexpurgo")
        excl = reason.isNotNull() & (reason != F.lit(NOT_EXCLUDED_REASON))
        whole = f.raw.agg(
            F.count_if(excl).alias("excluded"), F.count(F.lit(1)).alias("rows"),
            F.count_if(reason.isNull()).alias("null_reason"),
        )
        per = f.raw.groupBy(_role(f, "unit")).agg((F.count_if(excl) / F.count(F.lit(1))).alias("rate"))
        q = _quantiles(per, "rate", {"_p50": 0.5, "_p90": 0.9, "_p99": 0.99})
        out.append(whole.crossJoin(q).select(  # two one-row aggregates
            F.lit(f.name).alias("source_file"), "excluded", "rows",
            round_half_up(100 * F.col("excluded") / F.col("rows"), 2).alias("pct"), "null_reason",
            round_half_up("_p50", 3).alias("unit_p50"), round_half_up("_p90", 3).alias("unit_p90"),
            round_half_up("_p99", 3).alias("unit_p99"),
        ))
    return _union(out)


def fold_text_udf():
    """Pandas UDF that removes accents (decomposed marks), upper-cases, and
    turns ';' or '-' with surrounding white space into '|'.

    Built as a nested function so it is shipped to Python workers by value and
    needs nothing from this package there.
    """
    def fold(texts: pd.Series) -> pd.Series:
        import re
        import unicodedata

        def one(text):
            if text is None:
                return None
            d = unicodedata.normalize("NFD", text)
            d = "".join(ch for ch in d if not unicodedata.combining(ch))
            return re.sub(r"\s*[;-]\s*", "|", d.upper())

        return texts.map(one)

    return F.pandas_udf(fold, StringType())


def cause_cardinality(old: RawFile, new: RawFile) -> DataFrame:
    """Distinct values of the four new-layout cause levels, and of legacy cause
    texts before and after folding spelling variants. Folding runs on the
    distinct texts only."""
    levels = {"origin": "dscfatogeradororigem", "type": "dscfatogeradortipo",
              "cause": "dscfatogeradorcausa", "detail": "dscfatogeradordetalhe"}
    n = new.raw.agg(*[F.count_distinct(c).alias(k) for k, c in levels.items()])
    raw_texts = old.raw.select(F.col("dscfatogeradorinterrupcao").alias("t")).filter("t is not null").distinct()
    folded = raw_texts.select(fold_text_udf()("t").alias("f")).agg(F.count_distinct("f").alias("legacy_folded"))
    raw_n = raw_texts.agg(F.count(F.lit(1)).alias("legacy_raw"))
    one = n.crossJoin(raw_n).crossJoin(folded)  # one-row aggregates
    names = list(levels) + ["legacy_raw", "legacy_folded"]
    pairs = ", ".join(f"'{k}', `{k}`" for k in names)
    return one.select(F.expr(f"stack({len(names)}, {pairs}) as (measure, distinct_values)"))


# ----------------------------------------------------------------- durations and municipalities

def duration_profile(files: list[RawFile]) -> DataFrame:
    """Duration sanity per file in minute boundaries."""
    out = []
    for f in files:
        end = F.col(END)
        mins = F.when(end.isNotNull(), minute_boundaries(F.col(START), end))
        m = f.raw.select(mins.alias("m"), end.isNotNull().alias("_e"))
        counts = m.agg(
            F.count_if(F.col("m") < 0).alias("negative"), F.count_if(F.col("m") == 0).alias("zero"),
            F.count_if(F.col("m") > 1440).alias("over_day"), F.count_if(F.col("m") > 10080).alias("over_week"),
            F.max("m").alias("max_min"), F.count_if("_e").alias("with_end"), F.count_if(~F.col("_e")).alias("no_end"),
        )
        q = _quantiles(m, "m", {"_p50": 0.5, "_p95": 0.95})
        out.append(counts.crossJoin(q).select(  # one-row aggregates
            F.lit(f.name).alias("source_file"), "negative", "zero", "over_day", "over_week",
            round_half_up("_p50", 1).alias("median_min"), round_half_up("_p95", 1).alias("p95_min"),
            "max_min", "with_end", "no_end",
        ))
    return _union(out)


def municipality_profile(files: list[RawFile], top: int = 10) -> DataFrame:
    """Distinct codes and states, malformed and NULL counts, and the worst acronyms per file."""
    out = []
    for f in files:
        code = F.col("codmunicipioibge")
        txt = code.cast("string")
        ok = F.length(txt) == 7
        whole = f.raw.agg(
            F.count_distinct(code).alias("municipalities"), F.count_distinct(F.substring(txt, 1, 2)).alias("states"),
            F.count_if(F.length(txt) != 7).alias("malformed"), F.count_if(code.isNull()).alias("nulls"),
            F.count_distinct(F.when(ok, code)).alias("valid_municipalities"),
            F.count_distinct(F.when(ok, F.substring(txt, 1, 2))).alias("valid_states"),
        )
        bad = f.raw.filter(F.length(txt) != 7).groupBy(F.col("sigagente").alias("utility_code")).agg(
            F.count(F.lit(1)).alias("rows"))
        w = Window.orderBy(F.col("rows").desc(), F.col("utility_code").asc_nulls_last())  # one row per acronym
        worst = (
            bad.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top)
            .agg(F.sort_array(F.collect_list(F.struct("_r", "utility_code", "rows"))).alias("_w"))
            .select(F.transform("_w", lambda x: F.struct(x["utility_code"].alias("utility_code"), x["rows"].alias("rows"))).alias("worst"))
        )
        out.append(whole.crossJoin(worst).select(F.lit(f.name).alias("source_file"), "*"))  # one-row aggregates
    return _union(out)


def municipality_prefix_rows(files: list[RawFile]) -> DataFrame:
    """Rows per code prefix and per code length, with the smallest and greatest code."""
    out = []
    for f in files:
        code = F.col("codmunicipioibge")
        txt = code.cast("string")
        for kind, val in (("prefix", F.substring(txt, 1, 2)), ("length", F.length(txt).cast("string"))):
            out.append(f.raw.groupBy(val.alias("value")).agg(
                F.count(F.lit(1)).alias("rows"), F.min(code).alias("min_code"), F.max(code).alias("max_code"),
            ).select(F.lit(f.name).alias("source_file"), F.lit(kind).alias("kind"), "value", "rows", "min_code", "max_code"))
    return _union(out)


# ----------------------------------------------------------------- approximate profiles

def approx_distinct_counts(files: list[RawFile], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct units, utilities, codes and full keys per file."""
    out = []
    for f in files:
        u, c, s = _role(f, "utility"), _role(f, "code"), F.col(START)
        key = F.when(u.isNotNull() & c.isNotNull() & s.isNotNull(), F.xxhash64(u, c, s))
        out.append(f.raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(_role(f, "unit"), rsd).alias("units"),
            F.approx_count_distinct(u, rsd).alias("utilities"),
            F.approx_count_distinct(c, rsd).alias("codes"),
            F.approx_count_distinct(key, rsd).alias("keys"),
        ).select(F.lit(f.name).alias("source_file"), "*"))
    return _union(out)


def approx_indicator_quantiles(um: DataFrame) -> DataFrame:
    """Sketch estimates of DEC quantiles per period and overall (period NULL)."""
    rows = um.filter(F.col("dec_approx").isNotNull())
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    per = sketch_quantiles(rows, ["period"], "dec_approx", probs)
    overall = sketch_quantiles(rows.withColumn("_all", F.lit(1)), ["_all"], "dec_approx", probs).drop("_all") \
        .withColumn("period", F.lit(None).cast("int"))
    return per.unionByName(overall).select(
        F.col("period").cast("int"), F.col("n").alias("unit_months"), "p50", "p90", "p99")


def approx_duration_quantiles(clean: DataFrame) -> DataFrame:
    """Sketch estimates of median and 95th-percentile duration per file and period."""
    q = sketch_quantiles(clean, ["source_file", "period"], "duration_min", {"p50_min": 0.5, "p95_min": 0.95})
    stats = clean.groupBy("source_file", "period").agg(
        F.count(F.lit(1)).alias("rows"), F.max("duration_min").alias("max_min"))
    j = stats.join(q, on=[stats["source_file"] == q["source_file"], stats["period"].eqNullSafe(q["period"])], how="left")
    return j.select(stats["source_file"], stats["period"], "rows", "p50_min", "p95_min", "max_min")

