"""Reference SQL for the jobs, in DuckDB's dialect.

Each constant states what one job returns, written independently of the DataFrame code,
over the five source tables registered as views under their own names. The tests run
them in DuckDB and compare the results with the Spark jobs as multisets.
"""

from __future__ import annotations

from stockrecon.config import MISSING_TOKENS, WHITESPACE

# The cleaning white-space set, as a DuckDB string expression.
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _clean(x: str, null_as_text: bool = True) -> str:
    if null_as_text:
        return f"trim(COALESCE(CAST({x} AS VARCHAR), 'None'), {_WS})"
    return f"trim(CAST({x} AS VARCHAR), {_WS})"


def _lot(x: str) -> str:
    return f"CASE WHEN {_clean(x)} NOT IN ({_TOKENS}) THEN {_clean(x)} END"


def _qty(x: str) -> str:
    return f"COALESCE(CASE WHEN isnan({x}) THEN 0.0 ELSE {x} END, 0.0)"


def stock_tables_cte(null_as_text: bool = True) -> str:
    """Common table expressions for the stock tables of a run; with ``null_as_text`` off,
    missing source values stay NULL after cleaning."""
    def c(x: str) -> str:
        return _clean(x, null_as_text)

    return f"""
erp_extract AS (
  WITH held AS (
    SELECT ITNO, WHLO, WHSL, BANO, SUM(STQT) AS qty FROM erp_locations
    WHERE COALESCE(WHLO, '300') NOT IN ('300', '301', '302') GROUP BY ALL
  ), codes AS (  -- an item's repeated alias rows each count its stock again
    SELECT ITNO, POPN, COUNT(*) AS times FROM erp_aliases WHERE ALWQ = 'WMS' AND ALWT = 3 GROUP BY ALL
  )
  SELECT ITNO AS SKU, ITTY AS Type, WHLO AS Depot, WHSL AS Emplacement, BANO AS Lot,
         qty * COALESCE(times, 1) AS Quantite, COALESCE(POPN, 'N/A') AS WMS
  FROM held LEFT JOIN codes USING (ITNO) LEFT JOIN erp_items USING (ITNO)
),
wms_extract AS (
  SELECT GECART AS SKU, GECQAL AS Qualite_Origine, SUM(GEQGEI) AS Stock_en_VL, GELOTF AS Lot_1
  FROM wms_units
  WHERE GECACT = 'WLF' AND GECTST IN ('020', '200')
  GROUP BY GECACT, GECDPO, GECART, GECQAL, GELOTF
),
po_extract AS (
  SELECT WHLO AS Depot, PUNO AS PO FROM erp_orders WHERE TRY_CAST(trim(WHLO) AS INTEGER) = 150
),
erp_clean AS (
  SELECT COALESCE(CASE WHEN {c('WMS')} NOT IN ({_TOKENS}) THEN {c('WMS')} END,
                  {c('SKU')}) AS sku,
         {c('SKU')} AS erp_sku,
         {_lot('Lot')} AS lot,
         {c('Depot')} AS depot,
         {c('Emplacement')} AS category,
         {c('Type')} AS item_type,
         {_qty('Quantite')} AS erp_qty
  FROM erp_extract
),
wms_clean AS (
  SELECT {c('SKU')} AS sku, {_lot('Lot_1')} AS lot, {c('Qualite_Origine')} AS quality,
         {_qty('Stock_en_VL')} AS wms_qty
  FROM wms_extract
),
erp_stock AS (
  SELECT c.*,
         CASE WHEN depot = '400' THEN 1 ELSE 0 END AS is_sms,
         CASE WHEN lot IS NOT NULL AND lot IN (SELECT PO FROM po_extract WHERE PO IS NOT NULL)
              THEN 1 ELSE 0 END AS is_150
  FROM erp_clean c
),
wms_stock AS (
  SELECT c.*,
         CASE quality WHEN 'STD' THEN 'STOCK'
                      WHEN 'CAT' THEN 'NDISP' WHEN 'QUA' THEN 'NDISP'
                      WHEN 'REC' THEN 'NDISP' WHEN 'RET' THEN 'NDISP'
                      WHEN 'BLO' THEN 'DES' WHEN 'DES' THEN 'DES'
                      WHEN 'DEF' THEN 'DEF'
                      ELSE 'UNMAPPED_REFLEX' END AS category
  FROM wms_clean c
)"""


STOCK_TABLES_CTE = stock_tables_cte()


def with_stock_tables(ctes: str, select: str, null_as_text: bool = True) -> str:
    """A query over the stock tables plus extra CTEs (``ctes`` may be empty)."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {stock_tables_cte(null_as_text)}{extra}\n{select}"


def _stock_sums(depots: tuple[str, ...]) -> str:
    return ",\n".join(f"SUM(CASE WHEN depot = '{d}' THEN erp_qty ELSE 0.0 END) AS stock_{d}"
                      for d in depots)


def reconciliation_ctes(depots: tuple[str, ...], sum_lot_lines: bool, name: str = "recon") -> str:
    """CTEs ending in ``name``: the reconciliation of WMS lines against ``depots``."""
    in_list = ", ".join(f"'{d}'" for d in depots)
    if sum_lot_lines:
        lot_lines = ("SELECT sku, lot, NULL AS quality, category, SUM(wms_qty) AS wms_qty "
                     "FROM wms_stock WHERE lot IS NOT NULL GROUP BY sku, lot, category")
    else:
        lot_lines = "SELECT sku, lot, quality, category, wms_qty FROM wms_stock WHERE lot IS NOT NULL"
    stocks = ", ".join(f"COALESCE(e.stock_{d}, 0.0) AS stock_{d}" for d in depots)
    total = " + ".join(f"COALESCE(e.stock_{d}, 0.0)" for d in depots)
    return f"""{name}_erp AS (
  SELECT sku, category, lot, item_type, {_stock_sums(depots)}
  FROM erp_stock WHERE depot IN ({in_list}) GROUP BY sku, category, lot, item_type
),
{name}_wms AS (
  {lot_lines}
  UNION ALL
  SELECT sku, NULL, NULL, category, SUM(wms_qty) FROM wms_stock WHERE lot IS NULL
  GROUP BY sku, category
),
{name} AS (
  SELECT w.sku, w.lot, w.quality, e.item_type, w.category, w.wms_qty, {stocks},
         {total} AS erp_total, w.wms_qty - ({total}) AS gap
  FROM {name}_wms w LEFT JOIN {name}_erp e
    ON w.sku = e.sku AND w.category = e.category AND w.lot IS NOT DISTINCT FROM e.lot
)"""


RESIDUALS_CTE = """residual_rows AS (
  SELECT e.erp_sku, e.sku, e.lot, e.depot, e.category, e.erp_qty,
         CASE WHEN e.lot IS NOT NULL THEN 'NO_MATCH_WITH_LOT' ELSE 'NO_MATCH_NO_LOT' END
           AS residual_reason
  FROM erp_stock e
  WHERE NOT EXISTS (SELECT 1 FROM wms_stock w
                    WHERE w.sku = e.sku AND w.category = e.category
                      AND w.lot IS NOT DISTINCT FROM e.lot)
)"""

ERP_EXTRACT_SQL = with_stock_tables("", "SELECT * FROM erp_extract")
WMS_EXTRACT_SQL = with_stock_tables("", "SELECT * FROM wms_extract")
PO_EXTRACT_SQL = with_stock_tables("", "SELECT * FROM po_extract")
ERP_CLEAN_SQL = with_stock_tables("", "SELECT * FROM erp_clean")
WMS_CLEAN_SQL = with_stock_tables("", "SELECT * FROM wms_clean")
ERP_STOCK_SQL = with_stock_tables("", "SELECT * FROM erp_stock")
WMS_STOCK_SQL = with_stock_tables("", "SELECT * FROM wms_stock")
RECONCILIATION_SQL = with_stock_tables(
    reconciliation_ctes(("100", "150", "400"), sum_lot_lines=False), "SELECT * FROM recon")
RESIDUALS_SQL = with_stock_tables(RESIDUALS_CTE, "SELECT * FROM residual_rows")


def _planned_ctes(source: str, as_coded: bool) -> str:
    """CTE ``planned``: withdrawals per depot over the reconciliation CTE ``source``."""
    if as_coded:
        need, cap, other = "gap", lambda d: f"stock_{d}", "NULL"
        second = "greatest(gap - least(gap, stock_100), 0.0)"
    else:
        need, cap, other = "greatest(-gap, 0.0)", lambda d: f"greatest(stock_{d}, 0.0)", "0.0"
        second = f"least({need} - least({need}, {cap('100')}), {cap('150')})"
    a01 = "category IN ('STOCK', 'NDISP') AND item_type = 'A01'"
    a06 = "category IN ('STOCK', 'NDISP') AND item_type = 'A06'"
    blocked = "category IN ('DES', 'DEF')"
    total = " + ".join(f"COALESCE(withdraw_{d}, 0.0)" for d in ("100", "150", "200", "400"))
    return f"""routed AS (
  SELECT s.*,
    CAST(CASE WHEN {a01} THEN least({need}, {cap('100')}) ELSE {other} END AS DOUBLE) AS withdraw_100,
    CAST(CASE WHEN {a01} THEN {second} ELSE {other} END AS DOUBLE) AS withdraw_150,
    CAST(CASE WHEN {blocked} THEN least({need}, {cap('200')}) ELSE {other} END AS DOUBLE) AS withdraw_200,
    CAST(CASE WHEN {a06} THEN least({need}, {cap('400')}) ELSE {other} END AS DOUBLE) AS withdraw_400
  FROM {source} s
),
planned AS (
  SELECT r.*, {total} AS withdraw_total,
         erp_total - ({total}) AS erp_total_after,
         wms_qty - (erp_total - ({total})) AS gap_after
  FROM routed r
)"""


CORRECTION_RECONCILIATION_SQL = with_stock_tables(
    reconciliation_ctes(("100", "150", "200", "400"), sum_lot_lines=True),
    "SELECT * FROM recon")

PLANNED_WITHDRAWALS_CTES = (reconciliation_ctes(("100", "150", "200", "400"), sum_lot_lines=True)
                            + ",\n" + _planned_ctes("recon", as_coded=False))
AS_CODED_WITHDRAWALS_CTES = (reconciliation_ctes(("100", "150", "200", "400"), sum_lot_lines=False)
                             + ",\n" + _planned_ctes("recon", as_coded=True))

PLANNED_WITHDRAWALS_SQL = with_stock_tables(PLANNED_WITHDRAWALS_CTES, "SELECT * FROM planned")
WITHDRAWALS_AS_CODED_SQL = with_stock_tables(
    AS_CODED_WITHDRAWALS_CTES,
    "SELECT * EXCLUDE (erp_total_after, gap_after) FROM planned")


def _demand_ctes(summed: bool) -> str:
    """CTEs ``demand`` (one row per demand, ``did`` its identity) and ``taking``."""
    per_depot = " UNION ALL ".join(
        f"SELECT did, sku, lot, category, '{d}' AS depot, withdraw_{d} AS q FROM numbered"
        for d in ("100", "150", "200", "400"))
    if summed:
        demand = (f"SELECT sku, lot, category, depot, 0 AS did, SUM(q) AS demand FROM ({per_depot}) "
                  "WHERE q > 0 GROUP BY sku, lot, category, depot")
    else:
        demand = f"SELECT sku, lot, category, depot, did, q AS demand FROM ({per_depot}) WHERE q > 0"
    return f"""numbered AS (SELECT row_number() OVER () AS did, * FROM planned),
demand AS ({demand}),
taking AS (
  SELECT e.depot, e.erp_sku, e.category, e.lot, e.erp_qty, d.demand,
         COALESCE(SUM(e.erp_qty) OVER (
           PARTITION BY d.did, e.sku, e.lot, e.category, e.depot
           ORDER BY e.erp_qty DESC, e.erp_sku
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS ahead
  FROM erp_stock e JOIN demand d
    ON e.sku = d.sku AND e.category = d.category AND e.depot = d.depot
   AND e.lot IS NOT DISTINCT FROM d.lot
  WHERE e.erp_qty > 0
)"""


UPDATE_LINES_SELECT = """SELECT CAST(100 AS INTEGER) AS CONO, depot AS WHLO, erp_sku AS ITNO,
       category AS WHSL, COALESCE(lot, '') AS BANO,
       CAST(trunc(least(erp_qty, demand - ahead)) AS BIGINT) AS STQI,
       CAST(2 AS INTEGER) AS STAG, 'ECART' AS BREM, 'X01' AS RSCD
FROM taking WHERE demand > ahead"""

UPDATE_LINES_CTES = PLANNED_WITHDRAWALS_CTES + ",\n" + _demand_ctes(summed=True)
UPDATE_LINES_SQL = with_stock_tables(UPDATE_LINES_CTES, UPDATE_LINES_SELECT)
UPDATE_LINES_AS_CODED_SQL = with_stock_tables(
    AS_CODED_WITHDRAWALS_CTES + ",\n" + _demand_ctes(summed=False), UPDATE_LINES_SELECT)

CORRECTION_DRY_RUN_SQL = with_stock_tables(UPDATE_LINES_CTES + f""",
taken AS (
  SELECT WHLO, ITNO, WHSL, BANO, COUNT(*) AS lines, SUM(STQI) AS withdrawn
  FROM ({UPDATE_LINES_SELECT}) GROUP BY ALL
),
physical AS (
  SELECT {_clean('WHLO')} AS WHLO, {_clean('ITNO')} AS ITNO, {_clean('WHSL')} AS WHSL,
         COALESCE({_lot('BANO')}, '') AS BANO, SUM({_qty('STQT')}) AS qty
  FROM erp_locations GROUP BY ALL
),
booked AS (
  SELECT taken.*, COALESCE(qty, 0) AS stock_before, COALESCE(qty, 0) - withdrawn AS rest
  FROM taken LEFT JOIN physical USING (WHLO, ITNO, WHSL, BANO)
)""", """
SELECT WHLO, ITNO, WHSL, BANO, lines, stock_before, CAST(withdrawn AS BIGINT) AS withdrawn,
       CASE WHEN ABS(rest) < 0.000001 THEN 0 ELSE rest END AS stock_after, rest <= -0.000001 AS overdrawn
FROM booked""")

UNMET_DEMAND_SQL = with_stock_tables(
    PLANNED_WITHDRAWALS_CTES + ",\n" + _demand_ctes(summed=True), """
SELECT d.sku, d.lot, d.category, d.depot, d.demand,
       COALESCE((SELECT SUM(e.erp_qty) FROM erp_stock e
                 WHERE e.erp_qty > 0 AND e.sku = d.sku AND e.category = d.category
                   AND e.depot = d.depot AND e.lot IS NOT DISTINCT FROM d.lot), 0.0) AS available,
       d.demand - COALESCE((SELECT SUM(e.erp_qty) FROM erp_stock e
                 WHERE e.erp_qty > 0 AND e.sku = d.sku AND e.category = d.category
                   AND e.depot = d.depot AND e.lot IS NOT DISTINCT FROM d.lot), 0.0) AS unmet
FROM demand d
WHERE d.demand > COALESCE((SELECT SUM(e.erp_qty) FROM erp_stock e
                 WHERE e.erp_qty > 0 AND e.sku = d.sku AND e.category = d.category
                   AND e.depot = d.depot AND e.lot IS NOT DISTINCT FROM d.lot), 0.0)""")

WITHDRAWAL_SUMMARY_SQL = with_stock_tables(
    UPDATE_LINES_CTES + ",\nlines AS (" + UPDATE_LINES_SELECT + ")", """
SELECT WHLO, WHSL, COUNT(*) AS lines, COUNT(DISTINCT ITNO) AS items,
       COUNT(DISTINCT CASE WHEN BANO <> '' THEN BANO END) AS lots, CAST(SUM(STQI) AS BIGINT) AS units
FROM lines GROUP BY WHLO, WHSL""")

POST_WITHDRAWAL_BALANCE_SQL = with_stock_tables(PLANNED_WITHDRAWALS_CTES, """
SELECT category, COUNT(*) AS rows, SUM(wms_qty) AS wms_qty, SUM(erp_total) AS erp_total,
       SUM(gap) AS gap, SUM(withdraw_total) AS withdraw_total,
       SUM(erp_total_after) AS erp_total_after, SUM(gap_after) AS gap_after,
       COUNT(*) FILTER (WHERE gap < 0) AS surplus_rows,
       COUNT(*) FILTER (WHERE gap < 0 AND abs(gap_after) < 1e-9) AS cleared_rows
FROM planned GROUP BY category""")


_ALL = ("100", "150", "200", "300", "301", "302", "400")


def _wide(depots: tuple[str, ...], where: str = "TRUE", name: str = "wide") -> str:
    total = " + ".join(f"stock_{d}" for d in depots)
    return f"""{name}_sums AS (
  SELECT sku, category, lot, item_type, {_stock_sums(depots)}
  FROM erp_stock WHERE {where} GROUP BY sku, category, lot, item_type
),
{name} AS (SELECT *, {total} AS erp_total FROM {name}_sums)"""


EXCLUDE_RETURNS_SQL = with_stock_tables("", """
SELECT 'WMS' AS side, sku, lot, quality AS code, CAST(NULL AS VARCHAR) AS depot, wms_qty AS qty
FROM wms_stock WHERE quality IS DISTINCT FROM 'RET'
UNION ALL
SELECT 'ERP', sku, lot, category, depot, erp_qty FROM erp_stock
WHERE category IS DISTINCT FROM 'RETOUR'""")

COMPARE_ALL_DEPOTS_CTES = _wide(_ALL) + """,
comparison AS (
  SELECT w.sku, w.lot, w.quality, e.item_type, w.category, w.wms_qty,
         """ + ", ".join(f"e.stock_{d}" for d in _ALL) + """, e.erp_total
  FROM wms_stock w LEFT JOIN wide e
    ON w.sku = e.sku AND w.category = e.category AND w.lot IS NOT DISTINCT FROM e.lot
  WHERE w.lot IS NULL OR w.quality IS DISTINCT FROM 'RET'
)"""
COMPARE_ALL_DEPOTS_SQL = with_stock_tables(COMPARE_ALL_DEPOTS_CTES, "SELECT * FROM comparison")
NONZERO_DEPOT_SQL = with_stock_tables(
    COMPARE_ALL_DEPOTS_CTES,
    "SELECT * FROM comparison WHERE lot IS NOT NULL AND (stock_400 IS NULL OR stock_400 <> 0)")

MISSING_LOTS_SQL = with_stock_tables("", """
SELECT lot FROM erp_stock WHERE category IS DISTINCT FROM 'RETOUR'
EXCEPT
SELECT lot FROM wms_stock WHERE quality IS DISTINCT FROM 'RET'""")

ORPHAN_CTES = _wide(_ALL) + """,
orphans AS (
  SELECT sku, category, lot, item_type, """ + ", ".join(f"stock_{d}" for d in _ALL) + """, erp_total
  FROM wide e
  WHERE NOT EXISTS (SELECT 1 FROM wms_stock w
                    WHERE w.sku = e.sku AND w.category = e.category
                      AND ((e.lot IS NOT NULL AND w.lot = e.lot
                            AND w.quality IS DISTINCT FROM 'RET')
                        OR (e.lot IS NULL AND w.lot IS NULL)))
)"""
ORPHAN_STOCK_SQL = with_stock_tables(ORPHAN_CTES, "SELECT * FROM orphans")

TRACE_KEY_SQL = with_stock_tables(
    reconciliation_ctes(("100", "150", "400"), sum_lot_lines=False) + ",\n" + ORPHAN_CTES, """
SELECT 'erp_stock' AS stage, sku, lot, category, CAST(NULL AS DOUBLE) AS wms_qty, erp_qty
FROM erp_stock WHERE sku = 'W099999001'
UNION ALL SELECT 'wms_stock', sku, lot, category, wms_qty, NULL FROM wms_stock WHERE sku = 'W099999001'
UNION ALL SELECT 'reconciliation', sku, lot, category, wms_qty, erp_total FROM recon
WHERE sku = 'W099999001'
UNION ALL SELECT 'orphans', sku, lot, category, NULL, erp_total FROM orphans
WHERE sku = 'W099999001'""")

CLASSIFY_LOCATION_SQL = with_stock_tables("", """
SELECT sku, erp_sku, lot, depot, category AS location,
       CASE WHEN depot IN ('100', '150', '400') AND category = 'STOCK' THEN 'STOCK'
            WHEN depot IN ('100', '400') AND category = 'NDISP' THEN 'NDISP'
            WHEN depot IN ('100', '400') AND category = 'REJET' THEN 'REJET'
            WHEN depot = '200' AND category = 'DEF' THEN 'DEF'
            WHEN depot = '200' AND category = 'DES' THEN 'DES'
            ELSE 'UNMAPPED_ERP' END AS category,
       item_type, erp_qty, is_sms, is_150
FROM erp_stock""")

DEPOT_BLIND_SPOT_SQL = with_stock_tables("", """
SELECT erp_sku, sku, lot, depot, category, erp_qty FROM erp_stock e
WHERE depot NOT IN ('100', '150', '400')
  AND EXISTS (SELECT 1 FROM wms_stock w WHERE w.sku = e.sku AND w.category = e.category
                AND w.lot IS NOT DISTINCT FROM e.lot)""")

ALIAS_FANOUT_AUDIT_SQL = """
SELECT ITNO, COUNT(*) AS alias_rows, COUNT(DISTINCT POPN) AS aliases,
       COUNT(*) - COUNT(DISTINCT POPN) - MAX(CASE WHEN POPN IS NULL THEN 1 ELSE 0 END)
         AS repeated_rows
FROM erp_aliases WHERE ALWT = 3 AND ALWQ = 'WMS'
GROUP BY ITNO HAVING COUNT(*) > 1"""

ALIAS_TYPE_CONFLICTS_SQL = with_stock_tables("", """
SELECT sku, category, lot, COUNT(DISTINCT item_type) AS item_types,
       COUNT(DISTINCT erp_sku) AS items, SUM(erp_qty) AS erp_qty
FROM erp_stock WHERE depot IN ('100', '150', '400')
GROUP BY sku, category, lot HAVING COUNT(DISTINCT item_type) > 1""")

ITEMS_WITHOUT_MASTER_SQL = with_stock_tables("", """
SELECT erp_sku, depot, COUNT(*) AS lines, SUM(erp_qty) AS erp_qty
FROM erp_stock WHERE item_type = 'None' GROUP BY erp_sku, depot""")

_FOLD = "lower(rtrim({0}))"
KEY_SPELLING_CONFLICTS_SQL = with_stock_tables("""e AS (
  SELECT sku, lot, category, SUM(erp_qty) AS erp_qty FROM erp_stock WHERE lot IS NOT NULL
  GROUP BY sku, lot, category
),
w AS (
  SELECT sku, lot, category, SUM(wms_qty) AS wms_qty FROM wms_stock WHERE lot IS NOT NULL
  GROUP BY sku, lot, category
)""", """
SELECT e.sku AS erp_sku_key, e.lot AS erp_lot, e.category AS erp_category,
       w.sku AS wms_sku, w.lot AS wms_lot, w.category AS wms_category, e.erp_qty, w.wms_qty
FROM e JOIN w
  ON lower(rtrim(e.sku, ' ')) = lower(rtrim(w.sku, ' '))
 AND lower(rtrim(e.lot, ' ')) = lower(rtrim(w.lot, ' '))
 AND lower(rtrim(e.category, ' ')) = lower(rtrim(w.category, ' '))
WHERE e.sku <> w.sku OR e.lot <> w.lot OR e.category <> w.category""")

QUALITY_CONFLICTS_SQL = with_stock_tables("", """
SELECT sku, lot, category, COUNT(*) AS lines, COUNT(DISTINCT quality) AS qualities,
       SUM(wms_qty) AS wms_qty
FROM wms_stock WHERE lot IS NOT NULL GROUP BY sku, lot, category HAVING COUNT(*) > 1""")

UNMAPPED_QUALITIES_SQL = with_stock_tables("", """
SELECT quality, COUNT(*) AS lines, COUNT(DISTINCT sku) AS skus, SUM(wms_qty) AS wms_qty
FROM wms_stock WHERE category = 'UNMAPPED_REFLEX' GROUP BY quality""")

REPEATED_SOURCE_ROWS_SQL = """
SELECT ITNO, WHLO, WHSL, BANO, STQT, changed_at, COUNT(*) AS copies
FROM erp_locations GROUP BY ALL HAVING COUNT(*) > 1"""

NEGATIVE_STOCK_REPORT_SQL = with_stock_tables("", "SELECT * FROM erp_stock WHERE erp_qty < 0")

PO_LOT_STOCK_SQL = with_stock_tables("", """
SELECT depot, category, COUNT(*) AS lines, COUNT(DISTINCT lot) AS lots,
       COUNT(DISTINCT sku) AS skus, SUM(erp_qty) AS erp_qty
FROM erp_stock WHERE is_150 = 1 GROUP BY depot, category""")

ERP_STOCK_BY_DEPOT_SQL = with_stock_tables(
    _wide(("100", "150", "200", "400"), "depot IN ('100', '150', '200', '400')"),
    "SELECT * FROM wide")

GAP_BY_CATEGORY_SQL = with_stock_tables(
    reconciliation_ctes(("100", "150", "400"), sum_lot_lines=False), """
SELECT category, COUNT(*) AS lines, SUM(wms_qty) AS wms_qty, SUM(erp_total) AS erp_total,
       SUM(gap) AS gap, COUNT(*) FILTER (WHERE gap < 0) AS surplus_lines,
       COUNT(*) FILTER (WHERE gap > 0) AS shortage_lines,
       COUNT(*) FILTER (WHERE item_type IS NULL) AS unmatched_lines
FROM recon GROUP BY category""")

GAP_ROLLUP_SQL = with_stock_tables(
    reconciliation_ctes(("100", "150", "200", "400"), sum_lot_lines=True), """
SELECT 'detail' AS level, category, item_type, COUNT(*) AS lines, SUM(gap) AS gap,
       SUM(greatest(-gap, 0.0)) AS surplus, SUM(greatest(gap, 0.0)) AS shortage
FROM recon GROUP BY category, item_type
UNION ALL
SELECT 'category', category, NULL, COUNT(*), SUM(gap), SUM(greatest(-gap, 0.0)),
       SUM(greatest(gap, 0.0))
FROM recon GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, COUNT(*), SUM(gap), SUM(greatest(-gap, 0.0)), SUM(greatest(gap, 0.0))
FROM recon""")

TWO_SIDED_CTES = """w AS (SELECT sku, category, lot, SUM(wms_qty) AS wms_qty FROM wms_stock
      GROUP BY sku, category, lot),
e AS (SELECT sku, category, lot, SUM(erp_qty) AS erp_qty FROM erp_stock
      WHERE depot IN ('100', '150', '200', '400') GROUP BY sku, category, lot),
two_sided AS (
  SELECT COALESCE(w.sku, e.sku) AS sku, COALESCE(w.category, e.category) AS category,
         CASE WHEN w.sku IS NOT NULL THEN w.lot ELSE e.lot END AS lot,
         COALESCE(w.wms_qty, 0.0) AS wms_qty, COALESCE(e.erp_qty, 0.0) AS erp_qty,
         COALESCE(w.wms_qty, 0.0) - COALESCE(e.erp_qty, 0.0) AS gap,
         CASE WHEN w.sku IS NOT NULL AND e.sku IS NOT NULL THEN 'BOTH'
              WHEN w.sku IS NOT NULL THEN 'WMS_ONLY' ELSE 'ERP_ONLY' END AS status
  FROM w FULL OUTER JOIN e
    ON w.sku = e.sku AND w.category = e.category AND w.lot IS NOT DISTINCT FROM e.lot
)"""
TWO_SIDED_RECONCILE_SQL = with_stock_tables(TWO_SIDED_CTES, "SELECT * FROM two_sided")

TOP_GAPS_SQL = with_stock_tables(TWO_SIDED_CTES, """
SELECT sku, net_gap, abs_gap, CAST(row_number() OVER (ORDER BY abs_gap DESC, sku) AS INTEGER) AS rank
FROM (SELECT sku, SUM(gap) AS net_gap, abs(SUM(gap)) AS abs_gap FROM two_sided GROUP BY sku)
ORDER BY abs_gap DESC, sku LIMIT 100""")

UNMATCHED_WMS_STOCK_SQL = with_stock_tables(
    reconciliation_ctes(("100", "150", "400"), sum_lot_lines=False), """
SELECT sku, category, lot, COUNT(*) AS lines, COUNT(DISTINCT quality) AS qualities,
       SUM(wms_qty) AS wms_qty
FROM recon WHERE item_type IS NULL GROUP BY sku, category, lot""")

RESIDUAL_SUMMARY_SQL = with_stock_tables(RESIDUALS_CTE, """
SELECT depot, category, residual_reason, COUNT(*) AS lines, COUNT(DISTINCT sku) AS skus,
       SUM(erp_qty) AS erp_qty
FROM residual_rows GROUP BY depot, category, residual_reason""")

STOCK_CONSERVATION_CHECK_SQL = with_stock_tables(RESIDUALS_CTE, """
SELECT s.depot, s.erp_qty, COALESCE(r.residual_qty, 0.0) AS residual_qty,
       s.erp_qty - COALESCE(r.residual_qty, 0.0) AS matched_qty,
       s.depot IN ('100', '150', '400') AS compared,
       CASE WHEN s.depot IN ('100', '150', '400') THEN 0.0
            ELSE s.erp_qty - COALESCE(r.residual_qty, 0.0) END AS uncovered_qty
FROM (SELECT depot, SUM(erp_qty) AS erp_qty FROM erp_stock GROUP BY depot) s
LEFT JOIN (SELECT depot, SUM(erp_qty) AS residual_qty FROM residual_rows GROUP BY depot) r
  ON s.depot IS NOT DISTINCT FROM r.depot""")

CATEGORY_MISMATCH_SQL = with_stock_tables("""e AS (
  SELECT sku, lot, list_sort(list_distinct(list(category))) AS erp_categories,
         SUM(erp_qty) AS erp_qty
  FROM erp_stock WHERE lot IS NOT NULL AND depot IN ('100', '150', '200', '400')
  GROUP BY sku, lot
),
w AS (
  SELECT sku, lot, list_sort(list_distinct(list(category))) AS wms_categories,
         SUM(wms_qty) AS wms_qty
  FROM wms_stock WHERE lot IS NOT NULL GROUP BY sku, lot
)""", """
SELECT e.sku, e.lot, erp_categories, wms_categories, erp_qty, wms_qty
FROM e JOIN w ON e.sku = w.sku AND e.lot = w.lot
WHERE len(list_intersect(erp_categories, wms_categories)) = 0""")

RECONCILE_NULL_AWARE_SQL = with_stock_tables(
    reconciliation_ctes(("100", "150", "400"), sum_lot_lines=False), "SELECT * FROM recon",
    null_as_text=False)

RECONCILE_RELAXED_KEYS_SQL = with_stock_tables("""rx_erp AS (
  SELECT lower(rtrim(sku, ' ')) AS f_sku, lower(rtrim(category, ' ')) AS f_cat,
         lower(rtrim(lot, ' ')) AS f_lot, item_type,
         """ + _stock_sums(("100", "150", "400")) + """
  FROM erp_stock WHERE depot IN ('100', '150', '400') GROUP BY ALL
),
rx_wms AS (
  SELECT sku, lot, quality, category, wms_qty, lower(rtrim(sku, ' ')) AS f_sku,
         lower(rtrim(category, ' ')) AS f_cat, lower(rtrim(lot, ' ')) AS f_lot
  FROM wms_stock WHERE lot IS NOT NULL
  UNION ALL
  SELECT min(sku), NULL, NULL, min(category), SUM(wms_qty), f_sku, f_cat, NULL
  FROM (SELECT *, lower(rtrim(sku, ' ')) AS f_sku, lower(rtrim(category, ' ')) AS f_cat
        FROM wms_stock WHERE lot IS NULL)
  GROUP BY f_sku, f_cat
)""", """
SELECT w.sku, w.lot, w.quality, e.item_type, w.category, w.wms_qty,
       COALESCE(e.stock_100, 0.0) AS stock_100, COALESCE(e.stock_150, 0.0) AS stock_150,
       COALESCE(e.stock_400, 0.0) AS stock_400,
       COALESCE(e.stock_100, 0.0) + COALESCE(e.stock_150, 0.0) + COALESCE(e.stock_400, 0.0)
         AS erp_total,
       w.wms_qty - (COALESCE(e.stock_100, 0.0) + COALESCE(e.stock_150, 0.0)
                    + COALESCE(e.stock_400, 0.0)) AS gap
FROM rx_wms w LEFT JOIN rx_erp e
  ON w.f_sku = e.f_sku AND w.f_cat = e.f_cat AND w.f_lot IS NOT DISTINCT FROM e.f_lot""")

VALIDATE_SOURCES_SQL = """
WITH checks AS (
  SELECT 'erp_locations' AS table_name, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE ITNO IS NULL) AS null_key,
         COUNT(*) FILTER (WHERE ITNO <> trim(ITNO, {ws}) OR WHLO <> trim(WHLO, {ws})
                            OR WHSL <> trim(WHSL, {ws}) OR BANO <> trim(BANO, {ws})) AS padded_text,
         COUNT(*) FILTER (WHERE STQT IS NULL OR isnan(STQT) OR isinf(STQT)) AS bad_quantity,
         COUNT(*) FILTER (WHERE STQT < 0) AS negative_quantity,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM erp_locations)) AS repeated_rows
  FROM erp_locations
  UNION ALL
  SELECT 'wms_units', COUNT(*), COUNT(*) FILTER (WHERE GECART IS NULL),
         COUNT(*) FILTER (WHERE GECACT <> trim(GECACT, {ws}) OR GECTST <> trim(GECTST, {ws})
                            OR GECDPO <> trim(GECDPO, {ws}) OR GECART <> trim(GECART, {ws})
                            OR GECQAL <> trim(GECQAL, {ws}) OR GELOTF <> trim(GELOTF, {ws})),
         COUNT(*) FILTER (WHERE GEQGEI IS NULL OR isnan(GEQGEI) OR isinf(GEQGEI)),
         COUNT(*) FILTER (WHERE GEQGEI < 0),
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_units))
  FROM wms_units
)
SELECT table_name, "check", CAST(violations AS BIGINT) AS violations
FROM checks UNPIVOT (violations FOR "check" IN
  (rows, null_key, padded_text, bad_quantity, negative_quantity, repeated_rows))""".replace("{ws}", _WS)

QUARANTINE_BAD_QUANTITIES_SQL = """
SELECT 'erp_locations' AS table_name, ITNO AS item, BANO AS lot, STQT AS quantity,
       CASE WHEN STQT IS NULL THEN 'missing' WHEN isnan(STQT) OR isinf(STQT) THEN 'not_a_number'
            ELSE 'negative' END AS reason
FROM erp_locations WHERE STQT IS NULL OR isnan(STQT) OR isinf(STQT) OR STQT < 0
UNION ALL
SELECT 'wms_units', GECART, GELOTF, GEQGEI,
       CASE WHEN GEQGEI IS NULL THEN 'missing' WHEN isnan(GEQGEI) OR isinf(GEQGEI) THEN 'not_a_number'
            ELSE 'negative' END
FROM wms_units WHERE GEQGEI IS NULL OR isnan(GEQGEI) OR isinf(GEQGEI) OR GEQGEI < 0"""

CSV_EXPORT_SQL = with_stock_tables(UPDATE_LINES_CTES + ",\nlines AS (" + UPDATE_LINES_SELECT + ")", """
SELECT CAST(CONO AS VARCHAR) AS CONO, WHLO, ITNO, WHSL, BANO, CAST(STQI AS VARCHAR) AS STQI,
       CAST(STAG AS VARCHAR) AS STAG, BREM, RSCD
FROM lines""")


def _counts(names: tuple[str, ...], ctes: str = "") -> str:
    select = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS dataset, COUNT(*) AS row_count FROM {n}" for n in names)
    return with_stock_tables(ctes, select)


EXTRACTION_COUNTS_SQL = _counts(("erp_extract", "wms_extract", "po_extract", "erp_clean", "wms_clean"))
DEFAULT_RUN_COUNTS_SQL = with_stock_tables(
    reconciliation_ctes(("100", "150", "400"), sum_lot_lines=False, name="reconciliation")
    + ",\n" + RESIDUALS_CTE + ",\nresiduals AS (SELECT * FROM residual_rows)",
    "\nUNION ALL\n".join(f"SELECT '{n}' AS dataset, COUNT(*) AS row_count FROM {n}" for n in (
        "erp_extract", "wms_extract", "po_extract", "erp_clean", "wms_clean", "erp_stock",
        "wms_stock", "reconciliation", "residuals")))

DEDUP_UNITS_SQL = "SELECT DISTINCT * FROM wms_units"

HOURLY_MOVES_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, moved_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, moved_at) + INTERVAL 1 HOUR AS window_end,
       trim(COALESCE(GECQAL, 'None'), {_WS}) AS quality, COUNT(*) AS units,
       SUM(COALESCE(CASE WHEN isnan(GEQGEI) THEN 0.0 ELSE GEQGEI END, 0.0)) AS qty
FROM wms_units GROUP BY ALL"""

WITHDRAWAL_DEMANDS_SQL = with_stock_tables(
    PLANNED_WITHDRAWALS_CTES + ",\n" + _demand_ctes(summed=True),
    "SELECT sku, lot, category, depot, demand FROM demand")

ALLOCATIONS_SQL = with_stock_tables(
    PLANNED_WITHDRAWALS_CTES + ",\n" + _demand_ctes(summed=True), """
SELECT t.sku, t.lot, t.category, t.depot, t.erp_sku, t.erp_qty, t.demand,
       least(t.erp_qty, t.demand - t.ahead) AS take
FROM (SELECT e.sku, e.lot, e.category, e.depot, e.erp_sku, e.erp_qty, d.demand,
             COALESCE(SUM(e.erp_qty) OVER (
               PARTITION BY e.sku, e.lot, e.category, e.depot
               ORDER BY e.erp_qty DESC, e.erp_sku
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS ahead
      FROM erp_stock e JOIN demand d
        ON e.sku = d.sku AND e.category = d.category AND e.depot = d.depot
       AND e.lot IS NOT DISTINCT FROM d.lot
      WHERE e.erp_qty > 0) t
WHERE t.demand > t.ahead""")

# Reconciliation with WMS lines with a lot summed per key and quality (sites merged).
SITE_MERGED_RECONCILIATION_SQL = with_stock_tables(
    reconciliation_ctes(("100", "150", "400"), sum_lot_lines=False).replace(
        "SELECT sku, lot, quality, category, wms_qty FROM wms_stock WHERE lot IS NOT NULL",
        "SELECT sku, lot, quality, category, SUM(wms_qty) AS wms_qty FROM wms_stock "
        "WHERE lot IS NOT NULL GROUP BY sku, lot, quality, category"),
    "SELECT * FROM recon")
