"""Business measures evaluated for caller-chosen dimensions and filters.

A measure is a named formula over a few base aggregates (revenue, cost, OPEX,
customer counts, churn exposure). :func:`evaluate` computes each base
aggregate on its own source table, grouped by the requested dimension columns
that reach that table, joins the per-source results on their shared keys and
evaluates the formulas last. Facts are never joined to each other row by row,
so OPEX is not multiplied by sales lines and customers without sales are
kept.

Dimensions filter facts one way: a calendar or product column groups or
filters sales (and a calendar column ledger postings), while customer columns
group or filter customers, sales and churn scores. A source that a requested
column does not reach repeats its value on every row of the other columns
(for example the whole month's OPEX on every segment row).

Blank rules: a sum or difference of measures treats a missing side as 0
unless both are missing; a ratio is missing when its divisor is 0 or missing;
a count of no customers is missing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import blank_minus, blank_plus, ratio
from ledgerline.functions.bands import HIGH_RISK
from ledgerline.functions.money import TOTAL
from ledgerline.operators import _sql
from ledgerline.operators.numbering import rank_desc
from ledgerline.operators.scores import latest_customer_scores, latest_run_rows

# Dimension columns by dimension, and the key that links each to the facts.
DIMENSIONS = {
    "calendar": ("date_key", ("date_key", "date", "day", "month", "quarter", "year", "weekday",
                              "is_month_end", "year_month_key", "year_month_label", "month_name")),
    "customer": ("customer_id", ("customer_id", "segment", "region", "risk_score", "acquisition_date",
                                 "churn_date", "is_active", "spend_tier")),
    "product": ("product_id", ("product_id", "product_name", "category", "base_price", "direct_cost_ratio")),
    "account": ("account_id", ("account_id", "account_name", "account_type", "account_group", "reporting_line")),
    "cost_center": ("cost_center_id", ("cost_center_id", "department", "country", "manager")),
}
DIMENSION_OF = {c: d for d, (_, cols) in DIMENSIONS.items() for c in cols}

# Which dimensions reach each source.
REACH = {
    "sales_cal": {"calendar", "customer", "product"},
    "sales_all": {"calendar", "customer", "product"},
    "ledger": {"calendar", "account", "cost_center"},
    "customers": {"customer"},
    "scores": {"customer"},
    "risk": {"calendar", "customer", "product"},
    "rank": {"calendar", "customer", "product"},
}

# Base aggregates and their source.
BASE = {
    "R_cal": "sales_cal", "C_cal": "sales_cal",
    "R_all": "sales_all", "C_all": "sales_all",
    "O": "ledger",
    "N_all": "customers", "N_act": "customers", "N_churn": "customers",
    "P_avg": "scores", "H": "scores",
    "RaR": "risk", "CWR": "risk",
    "Rank": "rank",
}


@dataclass(frozen=True)
class Measure:
    name: str
    caption: str
    folder: str
    bases: tuple[str, ...]
    formula: object  # callable: dict[str, Column] -> Column


def _m(name, caption, folder, bases, formula):
    return Measure(name, caption, folder, tuple(bases), formula)


def _gm(b, r="R_cal", c="C_cal"):
    return blank_minus(b[r], b[c])


def _active(b):
    return F.nullif(b["N_act"], F.lit(0))


def _churned(b):
    return F.nullif(b["N_churn"], F.lit(0))


def _high_risk(b):
    return F.nullif(b["H"], F.lit(0))


def _arpu(b):
    return ratio(b["R_all"], F.nullif(b["N_all"], F.lit(0)))


def _gm_per_active(b):
    return ratio(_gm(b, "R_all", "C_all"), _active(b))


MEASURES = {
    m.name: m
    for m in [
        _m("total_revenue", "Total Revenue", "Financial", ["R_cal"], lambda b: b["R_cal"]),
        _m("total_cogs", "Total COGS", "Financial", ["C_cal"], lambda b: b["C_cal"]),
        _m("gross_margin", "Gross Margin", "Financial", ["R_cal", "C_cal"], lambda b: _gm(b).cast(TOTAL)),
        _m("gross_margin_pct", "Gross Margin %", "Financial", ["R_cal", "C_cal"],
           lambda b: ratio(_gm(b), b["R_cal"])),
        _m("total_opex", "Total OPEX", "Financial", ["O"], lambda b: b["O"]),
        _m("operating_profit", "Operating Profit", "Financial", ["R_cal", "C_cal", "O"],
           lambda b: blank_minus(_gm(b), b["O"]).cast(TOTAL)),
        _m("operating_margin_pct", "Operating Margin %", "Financial", ["R_cal", "C_cal", "O"],
           lambda b: ratio(blank_minus(_gm(b), b["O"]), b["R_cal"])),
        _m("active_customers", "Active Customers", "Customer", ["N_act"], _active),
        _m("churned_customers", "Churned Customers", "Customer", ["N_churn"], _churned),
        _m("churn_rate_actual", "Churn Rate (Actual)", "Customer", ["N_act", "N_churn"],
           lambda b: ratio(_churned(b), blank_plus(_active(b), _churned(b)))),
        _m("arpu", "ARPU (Average Revenue Per Customer)", "Customer", ["R_all", "N_all"], _arpu),
        _m("avg_gross_margin_per_customer", "Avg Gross Margin Per Customer", "Customer",
           ["R_all", "C_all", "N_act"], _gm_per_active),
        _m("customer_gm_pct", "Customer GM %", "Customer", ["R_all", "C_all", "N_act", "N_all"],
           lambda b: ratio(_gm_per_active(b), _arpu(b))),
        _m("product_revenue", "Product Revenue", "Product", ["R_all"], lambda b: b["R_all"]),
        _m("product_gross_margin", "Product Gross Margin", "Product", ["R_all", "C_all"],
           lambda b: _gm(b, "R_all", "C_all").cast(TOTAL)),
        _m("product_gm_pct", "Product GM %", "Product", ["R_all", "C_all"],
           lambda b: ratio(_gm(b, "R_all", "C_all"), b["R_all"])),
        _m("product_rank_by_revenue", "Product Rank by Revenue", "Product", ["Rank"], lambda b: b["Rank"]),
        _m("avg_churn_probability","Avg Churn Probability", "Churn", ["P_avg"], lambda b: b["P_avg"]),
        _m("high_risk_customers", "High-Risk Customers", "Churn", ["H"], _high_risk),
        _m("revenue_at_risk", "Revenue at Risk", "Churn", ["RaR"], lambda b: b["RaR"]),
        _m("avg_revenue_per_high_risk_customer", "Avg Revenue Per High-Risk Customer", "Churn",
           ["RaR", "H"], lambda b: ratio(b["RaR"], _high_risk(b))),
        _m("churn_weighted_revenue", "Churn Probability Weighted Revenue", "Churn", ["CWR"],
           lambda b: b["CWR"]),
        _m("high_risk_customer_pct", "High-Risk Customer %", "Churn", ["H", "N_act"],
           lambda b: ratio(_high_risk(b), _active(b))),
    ]
}


# Sources -----------------------------------------------------------------------


def _dim_frame(wh, dim: str) -> DataFrame:
    return {
        "calendar": wh.calendar,
        "customer": wh.customers,
        "product": wh.products,
        "account": wh.accounts,
        "cost_center": wh.cost_centers,
    }[dim]()


def _conditions(where: dict, dims: set[str], skip: set[str] = frozenset()) -> list[Column]:
    out = []
    for col, cond in (where or {}).items():
        if col in skip or DIMENSION_OF[col] not in dims:
            continue
        if isinstance(cond, Column):
            out.append(cond)
        elif isinstance(cond, (list, tuple, set, frozenset)):
            out.append(F.col(col).isin(list(cond)))
        else:
            out.append(F.col(col) == cond)
    return out


def _filter(df: DataFrame, conds: list[Column]) -> DataFrame:
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df


def _needed(source: str, by: list[str], where: dict) -> set[str]:
    cols = list(by) + list((where or {}).keys())
    return {DIMENSION_OF[c] for c in cols} & REACH[source]


def _with_dims(wh, facts: DataFrame, dims: set[str], by: list[str], where: dict, skip=frozenset()) -> DataFrame:
    """Join ``facts`` to each needed dimension (inner) and apply the filters."""
    for d in sorted(dims):
        key, cols = DIMENSIONS[d]
        wanted = {key} | {c for c in list(by) + list((where or {}).keys()) if DIMENSION_OF[c] == d}
        dim = _filter(_dim_frame(wh, d), _conditions(where, {d}, skip)).select(*sorted(wanted))
        facts = facts.join(dim, key)
    return facts


def _sales_lines(wh, by, where, dims: set[str]) -> tuple[DataFrame, list[str]]:
    """Sales pre-aggregated to (customer_id, requested non-customer keys).

    Calendar and products are small reference tables: they are joined to the
    lines map-side, and the pre-aggregation then collapses a hot customer's
    lines before the customer join. Every sales-based source builds this
    frame the same way, so sources that read the same columns share one scan
    and shuffle (Spark reuses the identical exchange).
    """
    lines = _with_dims(wh, wh.sales(), dims - {"customer"}, by, where)
    keys = sorted({"customer_id"} | {k for k in by if DIMENSION_OF[k] in dims - {"customer"}})
    return lines.groupBy(*keys).agg(F.sum("net_revenue").alias("_r"), F.sum("direct_cost").alias("_c")), keys


def _sales(wh, by, where, on_calendar: bool, r: str, c: str, per_customer: bool = False) -> tuple[DataFrame, list[str]]:
    """Revenue and cost by the requested keys.

    Lines are summed per customer first only where customers matter: for their
    columns, or (``per_customer``) to share that sum with a risk measure.
    """
    dims = _needed("sales_all", by, where) | ({"calendar"} if on_calendar else set())
    keys = [k for k in by if DIMENSION_OF[k] in dims]
    if "customer" in dims or per_customer:
        pre, _ = _sales_lines(wh, by, where, dims)
    else:
        pre = _with_dims(wh, wh.sales(), dims, by, where).withColumnsRenamed({"net_revenue": "_r", "direct_cost": "_c"})
    if "customer" in dims:
        pre = _with_dims(wh, pre, {"customer"}, by, where)
    agg = pre.groupBy(*keys).agg(F.sum("_r").cast(TOTAL).alias(r), F.sum("_c").cast(TOTAL).alias(c))
    return agg, keys


def _ledger(wh, by, where, accounts: Column | None = None) -> tuple[DataFrame, list[str]]:
    dims = _needed("ledger", by, where) | {"calendar"}
    keys = [k for k in by if DIMENSION_OF[k] in dims]
    # The OPEX condition replaces any caller filter on account_type.
    condition = F.col("account_type") == "OPEX" if accounts is None else accounts
    opex = wh.accounts().filter(condition).select("account_id")
    gl = wh.postings().join(opex, "account_id", "left_semi")
    gl = _with_dims(wh, gl, dims, by, where, skip={"account_type"})
    return gl.groupBy(*keys).agg((-F.sum("amount")).cast(TOTAL).alias("O")), keys


def _customers(wh, by, where) -> tuple[DataFrame, list[str]]:
    """Distinct customers, active and churned, per requested customer keys.

    Counted in two steps (one row per customer and group, then sums), which
    gives distinct counts without expanding the rows once per count. The active
    and churned counts have their own condition on ``is_active``, which takes
    the place of a caller's filter on it.
    """
    keys = [k for k in by if DIMENSION_OF[k] == "customer"]
    cust = _filter(wh.customers(), _conditions(where, {"customer"}, skip={"is_active"})).filter(F.col("customer_id").isNotNull())
    asked = _conditions({k: v for k, v in (where or {}).items() if k == "is_active"}, {"customer"})
    per = cust.withColumn("_asked", asked[0] if asked else F.lit(True)).groupBy(*keys, "customer_id").agg(
        F.max(F.col("_asked").cast("int")).alias("n"),
        F.max((F.col("is_active") == 1).cast("int")).alias("a"),
        F.max((F.col("is_active") == 0).cast("int")).alias("c"),
    )
    agg = per.groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("N_all"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("N_act"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("N_churn"),
    )
    return agg, keys


def _scores(wh, by, where) -> tuple[DataFrame, list[str]]:
    keys = [k for k in by if DIMENSION_OF[k] == "customer"]
    dims = _needed("scores", by, where)
    rows = latest_run_rows(wh.scores())
    if dims:
        rows = _with_dims(wh, rows, dims, by, where)
    p_avg = rows.groupBy(*keys).agg(F.avg("churn_probability").alias("P_avg"))
    per_customer = _with_dims(wh, latest_customer_scores(wh.scores(), wh.customers()), dims, by, where)
    h = per_customer.groupBy(*keys).agg(F.count_if(F.col("p") >= HIGH_RISK).alias("H"))
    if not keys:
        return _attach(p_avg, h), keys
    return _outer(p_avg, h, keys), keys


def _risk(wh, by, where) -> tuple[DataFrame, list[str]]:
    keys = [k for k in by if DIMENSION_OF[k] in REACH["risk"]]
    r, _ = _sales_lines(wh, by, where, _needed("sales_all", by, where))
    p = latest_customer_scores(wh.scores(), wh.customers())
    cust_dims = _needed("scores", by, where)
    p = _with_dims(wh, p, cust_dims, by, where) if cust_dims else p
    both = r.join(p, "customer_id")
    high = F.col("p") >= HIGH_RISK
    agg = both.groupBy(*keys).agg(
        F.sum(F.when(high, F.col("_r"))).cast(TOTAL).alias("RaR"),
        F.sum(F.col("_r").cast("double") * F.col("p")).alias("CWR"),
    )
    return agg, keys


def _rank(wh, by, where) -> tuple[DataFrame, list[str]]:
    """Rank of each product name among all names, within the other grouping
    columns. A filter on the name picks rows after ranking."""
    if "product_name" not in by:
        raise ValueError("product_rank_by_revenue needs product_name among the grouping columns")
    named = _conditions({k: v for k, v in (where or {}).items() if k == "product_name"}, {"product"})
    others = {k: v for k, v in (where or {}).items() if k != "product_name"}
    revenue, keys = _sales(wh, by, others, False, "_revenue", "_cost")
    group_keys = [k for k in keys if k != "product_name"]
    if not group_keys:
        return _filter(product_rank_by_revenue(wh, others).withColumnRenamed("value", "Rank"), named), keys
    revenue = revenue.withColumn("_revenue", F.coalesce("_revenue", F.lit(0).cast(TOTAL)))
    group = Window.partitionBy(*group_keys)
    # Names that sold nothing in a group count as 0 there: above a negative revenue.
    names = wh.products().agg(F.count_distinct(F.struct("product_name"))).scalar()
    unsold = F.when(F.col("_revenue") < 0, names - F.count(F.lit(1)).over(group)).otherwise(0)
    rank = (F.rank().over(group.orderBy(F.desc("_revenue"))) + unsold).cast("int")
    return _filter(revenue.select(*keys, rank.alias("Rank")), named), keys


_SOURCES = {
    "sales_cal": lambda wh, by, where, **options: _sales(wh, by, where, True, "R_cal", "C_cal", **options),
    "sales_all": lambda wh, by, where, **options: _sales(wh, by, where, False, "R_all", "C_all", **options),
    "ledger": _ledger,
    "customers": _customers,
    "scores": _scores,
    "risk": _risk,
    "rank": _rank,
}


def _attach(a: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``a``, as scalar
    subqueries (Spark merges subqueries over the same plan into one)."""
    return a.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def _outer(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` with NULL keys matching each other."""
    x, y = a.alias("x"), b.alias("y")
    cond = reduce(lambda p, q: p & q, [F.col(f"x.{k}").eqNullSafe(F.col(f"y.{k}")) for k in keys])
    rest = [c for c in a.columns if c not in keys] + [c for c in b.columns if c not in keys]
    return x.join(y, cond, "full").select(
        *[F.coalesce(F.col(f"x.{k}"), F.col(f"y.{k}")).alias(k) for k in keys], *rest
    )


def _left(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of ``b``'s values onto ``a`` by ``keys`` (NULLs match)."""
    if not keys:
        return _attach(a, b)
    x, y = a.alias("x"), b.alias("y")
    cond = reduce(lambda p, q: p & q, [F.col(f"x.{k}").eqNullSafe(F.col(f"y.{k}")) for k in keys])
    return x.join(y, cond, "left").select("x.*", *[F.col(f"y.{c}") for c in b.columns if c not in keys])


def _without_match(a: DataFrame, keys: list[str], b: DataFrame) -> DataFrame:
    """The rows of ``a`` whose ``keys`` no row of ``b`` has (NULLs match)."""
    x, y = a.alias("x"), b.select(*keys).distinct().alias("y")
    cond = reduce(lambda p, q: p & q, [F.col(f"x.{k}").eqNullSafe(F.col(f"y.{k}")) for k in keys])
    return x.join(y, cond, "left_anti")


def evaluate(wh, measures: list[str],by: list[str] = (), where: dict | None = None) -> DataFrame:
    """Evaluate named measures side by side.

    ``by`` lists dimension columns (calendar, customer, product, account or
    cost-center columns); ``where`` maps a dimension column to a value, a list
    of values or a Column condition. With no ``by`` the result is exactly one
    row. With ``by``, a row is kept when any requested measure is not NULL;
    the rows are those of the measures defined at the grain of every
    grouping column, and measures that reach only some columns are repeated
    along the others. OPEX that meets no such row (a year without sales) keeps
    a row of its own, the other columns NULL. Raises ``ValueError`` when no requested measure reaches
    all grouping columns (their rows would be every combination of unrelated
    dimension values).
    """
    by = list(by)
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    bad = [c for c in by + list((where or {}).keys()) if c not in DIMENSION_OF]
    if bad:
        raise ValueError(f"not dimension columns: {bad}")
    sources = sorted({BASE[b] for m in measures for b in MEASURES[m].bases})
    # With a calendar column requested, sales of any date are sales on
    # calendar days: both sales sources are then one aggregate.
    same_sales = {"sales_cal", "sales_all"} <= set(sources) and "calendar" in _needed("sales_all", by, where)
    if same_sales:
        sources.remove("sales_all")
    shared = {"per_customer": "risk" in sources}
    frames = {s: _SOURCES[s](wh, by, where, **(shared if s.startswith("sales") else {})) for s in sources}
    if same_sales:
        cal_sales, keys = frames["sales_cal"]
        frames["sales_cal"] = (cal_sales.withColumns({"R_all": F.col("R_cal"), "C_all": F.col("C_cal")}), keys)
    full = [s for s in sources if len(frames[s][1]) == len(by)]
    if by and not full:
        raise ValueError("no requested measure is defined at the grain of all grouping columns")
    if not by:
        result = reduce(_attach, [frames[s][0] for s in sources])
    else:
        rows = result = reduce(lambda a, b: _outer(a, b, by), [frames[s][0] for s in full])
        for s in sources:
            if s not in full:
                result = _left(result, frames[s][0], frames[s][1])
        if "ledger" in sources and "ledger" not in full and frames["ledger"][1]:
            result = result.unionByName(_without_match(*frames["ledger"], rows), allowMissingColumns=True)
    bases = {b: F.col(b) for s in sources for b in frames[s][0].columns if b in BASE}
    out = result.select(*by, *[MEASURES[m].formula(bases).alias(m) for m in measures])
    if by:
        out = out.filter(reduce(lambda a, b: a | b, [F.col(m).isNotNull() for m in measures]))
    return out


def with_ledger_cost(
    frame: DataFrame | None, wh, name: str, accounts: Column, by: list[str], where: dict | None = None
) -> DataFrame:
    """``frame`` (one row per ``by`` group, or None) beside the cost posted on
    the accounts that the condition picks, as column ``name``."""
    cost, keys = _ledger(wh, by, where, accounts)
    cost = cost.withColumnRenamed("O", name)
    if len(keys) == len(by):
        if frame is None:
            return cost
        return _outer(frame, cost, by) if by else _attach(frame, cost)
    if frame is None:
        raise ValueError("no requested measure is defined at the grain of all grouping columns")
    return _left(frame, cost, keys)


def measure(wh, name: str, by: list[str] = (), where: dict | None = None) -> DataFrame:
    """One measure as ``(by..., value)``."""
    return evaluate(wh, [name], by, where).withColumnRenamed(name, "value")


def product_rank_by_revenue(wh, where: dict | None = None) -> DataFrame:
    """Rank of every product name by lifetime revenue (unsold names count as 0);
    ties share a rank and leave a gap. A filter on the name itself is ignored
    while ranking, as the measure ranks among all names."""
    where = {k: v for k, v in (where or {}).items() if k != "product_name"}
    revenue, _ = _sales(wh, ["product_name"], where, False, "R", "C")
    names = wh.products().select("product_name").distinct()
    ranked = _left(names, revenue.select("product_name", "R"), ["product_name"]).withColumn(
        "R", F.coalesce("R", F.lit(0).cast(TOTAL))
    )
    return rank_desc(ranked, "R", "value").select("product_name", "value")


def kpi_slice(wh, measures: list[str], by: list[str] = (), where: dict | None = None) -> DataFrame:
    """Several measures side by side for the chosen dimensions and filters."""
    return evaluate(wh, measures, by, where)


# Reference SQL (DuckDB) of the measures as registered ---------------------------

_MONTHLY_BASE = f"""{_sql.SALES}, {_sql.CAL}, {_sql.POSTINGS},
rc AS (SELECT cal.year_month_key, sum(s.net_revenue) AS r, sum(s.direct_cost) AS c
       FROM s JOIN cal ON s.date_key = cal.date_key GROUP BY 1),
o AS (SELECT cal.year_month_key, -sum(gl.amount) AS o
      FROM gl JOIN cal ON gl.date_key = cal.date_key
      JOIN dim_account a ON a.account_id = gl.account_id AND a.account_type = 'OPEX' GROUP BY 1),
m AS (SELECT coalesce(rc.year_month_key, o.year_month_key) AS year_month_key, rc.r, rc.c, o.o,
             CASE WHEN rc.r IS NULL AND rc.c IS NULL THEN NULL
                  ELSE coalesce(rc.r, 0) - coalesce(rc.c, 0) END AS g
      FROM rc FULL JOIN o ON rc.year_month_key = o.year_month_key),
v AS (SELECT *, CASE WHEN g IS NULL AND o IS NULL THEN NULL
                     ELSE coalesce(g, 0) - coalesce(o, 0) END AS op FROM m)"""


def _monthly(expr: str) -> str:
    return f"""WITH {_MONTHLY_BASE}
SELECT year_month_key, value FROM (SELECT year_month_key, {expr} AS value FROM v) WHERE value IS NOT NULL"""


TOTAL_REVENUE_SQL = _monthly("r")
TOTAL_COGS_SQL = _monthly("c")
GROSS_MARGIN_SQL = _monthly("g")
GROSS_MARGIN_PCT_SQL = _monthly("CAST(g AS DOUBLE) / NULLIF(CAST(r AS DOUBLE), 0)")
TOTAL_OPEX_SQL = _monthly("o")
OPERATING_PROFIT_SQL = _monthly("op")
OPERATING_MARGIN_PCT_SQL = _monthly("CAST(op AS DOUBLE) / NULLIF(CAST(r AS DOUBLE), 0)")

_SEGMENT_BASE = f"""{_sql.SALES},
n AS (SELECT segment, count(DISTINCT customer_id) AS n_all,
             NULLIF(count(DISTINCT CASE WHEN is_active = 1 THEN customer_id END), 0) AS a,
             NULLIF(count(DISTINCT CASE WHEN is_active = 0 THEN customer_id END), 0) AS ch
      FROM dim_customer GROUP BY segment),
rc AS (SELECT c.segment, sum(s.net_revenue) AS r, sum(s.direct_cost) AS cost
       FROM s JOIN dim_customer c ON c.customer_id = s.customer_id GROUP BY c.segment),
v AS (SELECT n.*, rc.r, rc.cost,
             CASE WHEN rc.r IS NULL AND rc.cost IS NULL THEN NULL
                  ELSE coalesce(rc.r, 0) - coalesce(rc.cost, 0) END AS g
      FROM n LEFT JOIN rc ON n.segment IS NOT DISTINCT FROM rc.segment),
w AS (SELECT *, CAST(r AS DOUBLE) / NULLIF(n_all, 0) AS arpu, CAST(g AS DOUBLE) / a AS gpa FROM v)"""


def _segment(expr: str) -> str:
    return f"""WITH {_SEGMENT_BASE}
SELECT segment, value FROM (SELECT segment, {expr} AS value FROM w) WHERE value IS NOT NULL"""


ACTIVE_CUSTOMERS_SQL = _segment("a")
CHURNED_CUSTOMERS_SQL = _segment("ch")
CHURN_RATE_ACTUAL_SQL = _segment(
    "CAST(ch AS DOUBLE) / NULLIF(CASE WHEN a IS NULL AND ch IS NULL THEN NULL "
    "ELSE coalesce(a, 0) + coalesce(ch, 0) END, 0)"
)
ARPU_SQL = _segment("arpu")
AVG_GROSS_MARGIN_PER_CUSTOMER_SQL = _segment("gpa")
CUSTOMER_GM_PCT_SQL = _segment("gpa / NULLIF(arpu, 0)")

_PRODUCT_BASE = f"""{_sql.SALES},
v AS (SELECT p.product_id, sum(s.net_revenue) AS r, sum(s.direct_cost) AS c,
             CASE WHEN sum(s.net_revenue) IS NULL AND sum(s.direct_cost) IS NULL THEN NULL
                  ELSE coalesce(sum(s.net_revenue), 0) - coalesce(sum(s.direct_cost), 0) END AS g
      FROM s JOIN dim_product p ON p.product_id = s.product_id GROUP BY p.product_id)"""


def _product(expr: str) -> str:
    return f"""WITH {_PRODUCT_BASE}
SELECT product_id, value FROM (SELECT product_id, {expr} AS value FROM v) WHERE value IS NOT NULL"""


PRODUCT_REVENUE_SQL = _product("r")
PRODUCT_GROSS_MARGIN_SQL = _product("g")
PRODUCT_GM_PCT_SQL = _product("CAST(g AS DOUBLE) / NULLIF(CAST(r AS DOUBLE), 0)")

PRODUCT_RANK_BY_REVENUE_SQL = f"""WITH {_sql.SALES},
names AS (SELECT DISTINCT product_name FROM dim_product),
rev AS (SELECT p.product_name, sum(s.net_revenue) AS r
        FROM s JOIN dim_product p ON p.product_id = s.product_id GROUP BY p.product_name),
x AS (SELECT names.product_name, coalesce(rev.r, 0) AS r
      FROM names LEFT JOIN rev ON names.product_name IS NOT DISTINCT FROM rev.product_name)
SELECT product_name, CAST(rank() OVER (ORDER BY r DESC) AS INTEGER) AS value FROM x"""

_CHURN_BASE = f"""{_sql.SALES}, {_sql.LATEST_P},
r AS (SELECT s.customer_id, sum(s.net_revenue) AS r FROM s GROUP BY s.customer_id),
pr AS (SELECT latest.customer_id, latest.p, r.r FROM latest LEFT JOIN r ON r.customer_id = latest.customer_id),
h AS (SELECT NULLIF(count(*), 0) AS h FROM latest WHERE p >= 0.7),
rar AS (SELECT sum(r) AS rar FROM pr WHERE p >= 0.7),
act AS (SELECT NULLIF(count(DISTINCT customer_id), 0) AS act FROM dim_customer WHERE is_active = 1)"""

AVG_CHURN_PROBABILITY_SQL = """SELECT avg(churn_probability) AS value FROM churn_scores
WHERE run_date = (SELECT max(run_date) FROM churn_scores)"""
HIGH_RISK_CUSTOMERS_SQL = f"WITH {_CHURN_BASE} SELECT h AS value FROM h"
REVENUE_AT_RISK_SQL = f"WITH {_CHURN_BASE} SELECT rar AS value FROM rar"
AVG_REVENUE_PER_HIGH_RISK_CUSTOMER_SQL = f"WITH {_CHURN_BASE} SELECT CAST(rar AS DOUBLE) / h AS value FROM rar, h"
CHURN_WEIGHTED_REVENUE_SQL = f"WITH {_CHURN_BASE} SELECT sum(CAST(r AS DOUBLE) * p) AS value FROM pr"
HIGH_RISK_CUSTOMER_PCT_SQL = f"WITH {_CHURN_BASE} SELECT CAST(h AS DOUBLE) / act AS value FROM h, act"
