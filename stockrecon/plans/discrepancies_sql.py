"""Reference SQL for the jobs in :mod:`stockrecon.plans.discrepancies`, in DuckDB's dialect."""

from __future__ import annotations

from stockrecon.plans.reference_sql import _clean, _lot, _qty, CORRECTION_DRY_RUN_SQL, TWO_SIDED_CTES, with_stock_tables

MISSING_ALIASES_SQL = with_stock_tables("""i AS (
    SELECT DISTINCT erp_sku, lot, COUNT(DISTINCT lot) OVER (PARTITION BY erp_sku) AS lots
    FROM erp_stock WHERE lot IS NOT NULL),
a AS (
    SELECT DISTINCT sku AS article, lot, COUNT(DISTINCT lot) OVER (PARTITION BY sku) AS lots
    FROM wms_stock WHERE lot IS NOT NULL),
pairs AS (
    SELECT erp_sku, article, COUNT(*) AS shared, COUNT(*) / (any_value(i.lots) + any_value(a.lots) - COUNT(*)) AS similarity
    FROM i JOIN a USING (lot) GROUP BY erp_sku, article)""", """
SELECT erp_sku, article, shared, similarity FROM pairs
WHERE shared >= 2 AND similarity >= 0.5
  AND (erp_sku, article) NOT IN (SELECT (erp_sku, sku) FROM erp_stock)""")

MISTYPED_LOTS_SQL = with_stock_tables("""e AS (
    SELECT sku, lot, SUM(erp_qty) AS erp_qty FROM erp_stock WHERE lot IS NOT NULL GROUP BY sku, lot),
w AS (SELECT sku, lot, SUM(wms_qty) AS wms_qty FROM wms_stock WHERE lot IS NOT NULL GROUP BY sku, lot)""", """
SELECT e.sku, e.lot AS erp_lot, w.lot AS wms_lot, erp_qty, wms_qty
FROM e JOIN w ON e.sku = w.sku AND levenshtein(e.lot, w.lot) = 1
WHERE NOT EXISTS (SELECT 1 FROM w o WHERE o.sku = e.sku AND o.lot = e.lot)
  AND NOT EXISTS (SELECT 1 FROM e o WHERE o.sku = w.sku AND o.lot = w.lot)""")

TRANSFER_PROPOSALS_SQL = with_stock_tables(TWO_SIDED_CTES + """,
amounts AS (
    SELECT sku, category, lot, gap < 0 AS surplus, round(abs(gap), 3) AS amount FROM two_sided
    WHERE category <> 'UNMAPPED_REFLEX' AND round(abs(gap), 3) > 0),
ends AS (
    SELECT *, SUM(amount) OVER (PARTITION BY sku, surplus ORDER BY amount DESC, category, lot NULLS FIRST
                                ROWS UNBOUNDED PRECEDING) AS until FROM amounts)""", """
SELECT s.sku, s.category AS from_category, s.lot AS from_lot, t.category AS to_category, t.lot AS to_lot,
       least(s.until, t.until) - greatest(s.until - s.amount, t.until - t.amount) AS quantity
FROM ends s JOIN ends t ON s.sku = t.sku AND s.surplus AND NOT t.surplus
WHERE least(s.until, t.until) - greatest(s.until - s.amount, t.until - t.amount) > 0.0000001""")

GAP_LAST_ACTIVITY_SQL = with_stock_tables(TWO_SIDED_CTES + f""",
codes AS (SELECT ITNO, {_lot('POPN')} AS code FROM erp_aliases WHERE ALWT = 3 AND ALWQ = 'WMS'),
booked AS (
    SELECT COALESCE(c.code, {_clean('l.ITNO')}) AS sku, {_clean('l.WHSL')} AS category, {_lot('l.BANO')} AS lot,
           MAX(l.changed_at) AS erp_changed_at
    FROM erp_locations l LEFT JOIN codes c ON c.ITNO = l.ITNO
    WHERE {_clean('l.WHLO')} IN ('100', '150', '200', '400') GROUP BY 1, 2, 3),
qualities AS (SELECT DISTINCT quality, category FROM wms_stock),
moved AS (
    SELECT {_clean('GECART')} AS sku, q.category, {_lot('GELOTF')} AS lot, MAX(moved_at) AS wms_moved_at
    FROM wms_units JOIN qualities q ON q.quality = {_clean('GECQAL')}
    WHERE GECACT = 'WLF' AND GECTST IN ('020', '200') GROUP BY 1, 2, 3)""", """
SELECT t.sku, t.category, t.lot, t.gap, erp_changed_at, wms_moved_at,
       CASE WHEN erp_changed_at = wms_moved_at THEN 'BOTH'
            WHEN wms_moved_at IS NULL OR erp_changed_at > wms_moved_at THEN 'ERP' ELSE 'WMS' END AS last_side
FROM two_sided t
LEFT JOIN booked b ON b.sku = t.sku AND b.category = t.category AND b.lot IS NOT DISTINCT FROM t.lot
LEFT JOIN moved m ON m.sku = t.sku AND m.category = t.category AND m.lot IS NOT DISTINCT FROM t.lot
WHERE abs(t.gap) >= 0.000001""")

CORRECTION_FOLLOWUP_SQL = f"""
WITH later AS (
    SELECT {_clean('WHLO')} AS WHLO, {_clean('ITNO')} AS ITNO, {_clean('WHSL')} AS WHSL,
           COALESCE({_lot('BANO')}, '') AS BANO, SUM({_qty('STQT')}) AS found
    FROM erp_locations_later GROUP BY 1, 2, 3, 4),
compared AS (
    SELECT d.WHLO, d.ITNO, d.WHSL, d.BANO, stock_before, withdrawn, stock_after AS expected,
           COALESCE(found, 0.0) AS found
    FROM ({CORRECTION_DRY_RUN_SQL}) d LEFT JOIN later USING (WHLO, ITNO, WHSL, BANO))
SELECT *, found - expected AS difference,
       CASE WHEN withdrawn = 0 THEN 'NOTHING' WHEN abs(found - expected) < 0.000001 THEN 'BOOKED'
            WHEN abs(found - stock_before) < 0.000001 THEN 'NOT_BOOKED' ELSE 'OTHER' END AS status
FROM compared"""

MOVES_AS_KNOWN_SQL = f"""
WITH moves AS (
    SELECT delivery, date_trunc('hour', moved_at) AS window_start, {_clean('GECQAL')} AS quality, {_qty('GEQGEI')} AS qty
    FROM wms_moves)
SELECT d.delivery, window_start, quality, COUNT(*) AS units, SUM(qty) AS qty
FROM (SELECT DISTINCT delivery FROM wms_moves) d JOIN moves m ON m.delivery <= d.delivery
GROUP BY d.delivery, window_start, quality"""

MOVEMENT_SESSIONS_SQL = f"""
WITH moves AS (
    SELECT {_clean('GECART')} AS article, {_clean('GECDPO')} AS site, moved_at, {_qty('GEQGEI')} AS qty FROM wms_moves),
marked AS (
    SELECT *, moved_at - lag(moved_at) OVER (PARTITION BY article, site ORDER BY moved_at) <= INTERVAL 1 HOUR AS goes_on
    FROM moves),
numbered AS (
    SELECT *, COUNT(*) FILTER (goes_on IS NOT TRUE) OVER (
        PARTITION BY article, site ORDER BY moved_at ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT article, site, MIN(moved_at) AS started_at, MAX(moved_at) AS ended_at, COUNT(*) AS moves, SUM(qty) AS qty
FROM numbered GROUP BY article, site, session"""

RESTATED_HOURS_SQL = f"""
WITH moves AS (
    SELECT delivery, date_trunc('hour', moved_at) AS window_start, {_clean('GECQAL')} AS quality, {_qty('GEQGEI')} AS qty
    FROM wms_moves),
deliveries AS (
    SELECT delivery, MAX(MAX(moved_at)) OVER (ORDER BY delivery) AS latest FROM wms_moves GROUP BY delivery),
known AS (
    SELECT d.delivery, window_start, quality, COUNT(*) AS units, SUM(qty) AS qty, bool_or(m.delivery = d.delivery) AS brought
    FROM deliveries d JOIN moves m ON m.delivery <= d.delivery
    WHERE window_start + INTERVAL 1 HOUR <= latest GROUP BY d.delivery, window_start, quality),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY window_start, quality ORDER BY delivery) AS place FROM known)
SELECT window_start, quality, row_number() OVER (PARTITION BY window_start, quality ORDER BY delivery) AS version,
       delivery, units, qty
FROM placed WHERE brought OR place = 1"""

UNIT_MOVES_SQL = f"""
WITH units AS (
    SELECT DISTINCT unit_id, {_clean('GECART')} AS article, {_clean('GECDPO')} AS site, moved_at
    FROM wms_units WHERE GECART IS NOT NULL AND GECDPO IS NOT NULL),
moves AS (
    SELECT move_id, {_clean('GECART')} AS article, {_clean('GECDPO')} AS site, moved_at
    FROM wms_moves WHERE GECART IS NOT NULL AND GECDPO IS NOT NULL)
SELECT unit_id, move_id, u.moved_at AS unit_moved_at, m.moved_at AS move_moved_at
FROM units u JOIN moves m ON u.article = m.article AND u.site = m.site
 AND m.moved_at BETWEEN u.moved_at - INTERVAL 1 HOUR AND u.moved_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY unit_id ORDER BY abs(epoch_us(u.moved_at) - epoch_us(m.moved_at)), move_id) = 1"""
