-- Accounts of the latest customer month with the end of their owner's chain of links.
WITH RECURSIVE rows_ AS (
  SELECT {'b': BANCA, 'n': NDG} AS node, DATA_INS,
    CASE WHEN COD_ABI_SNDG_NDG_PREV IS NOT NULL AND COD_NDG_PREVLNT IS NOT NULL
          AND NOT (COD_ABI_SNDG_NDG_PREV = BANCA AND COD_NDG_PREVLNT = NDG)
         THEN {'b': COD_ABI_SNDG_NDG_PREV, 'n': COD_NDG_PREVLNT} END AS link
  FROM reagdg WHERE PERIODO_RIF = (SELECT max(PERIODO_RIF) FROM reagdg)
), latest AS (
  SELECT node, max(DATA_INS) AS d FROM rows_ GROUP BY node
), chosen AS (
  SELECT r.node, min(r.link) AS link
  FROM rows_ r JOIN latest l ON r.node = l.node
  WHERE r.DATA_INS = l.d OR l.d IS NULL
  GROUP BY r.node
), g AS (
  SELECT c.node, CASE WHEN c.link IN (SELECT node FROM chosen) THEN c.link END AS link FROM chosen c
), walk AS (
  SELECT node AS start, node AS cur, [node] AS path, false AS done FROM g
  UNION ALL
  SELECT w.start, g.link, list_append(w.path, g.link), list_contains(w.path, g.link)
  FROM walk w JOIN g ON g.node = w.cur
  WHERE NOT w.done AND g.link IS NOT NULL
), final AS (
  SELECT start, arg_max(path, len(path)) AS path, bool_or(done) AS looped FROM walk GROUP BY start
), loops AS (
  SELECT start, path, looped,
    CASE WHEN looped THEN list_slice(path, list_position(path, path[len(path)]), len(path) - 1)
         ELSE [path[len(path)]] END AS tail_loop
  FROM final
), resolved AS (
  SELECT start AS node,
         (SELECT min(x) FROM unnest(tail_loop) t(x)) AS root, path
  FROM loops
), hops AS (
  SELECT node, root, CAST(list_position(path, root) - 1 AS INTEGER) AS hops FROM resolved
)
SELECT a.BANCA, a.COD_UO, a.NUM_PARTITA, a.NDG, h.root.b AS ROOT_BANCA, h.root.n AS ROOT_NDG
FROM readdr a LEFT JOIN hops h ON h.node.b = a.BANCA AND h.node.n = a.NDG
WHERE a.PERIODO_RIF = (SELECT max(PERIODO_RIF) FROM reagdg)
