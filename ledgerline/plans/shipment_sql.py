"""Reference SQL (DuckDB dialect) stating what the shipment jobs return.

Tables are views named as in the warehouse: shipment_runs,
shipment_snapshots, shipments_dwh. Tests run these statements over the same
rows and compare with the Spark jobs."""

# Cleansing of one column: fill, upper-case (sharp s to SS), remap whole values.
def _cleanse(col: str, renames: dict[str, str]) -> str:
    u = f"replace(upper(coalesce({col}, 'UNKNOWN')), 'ẞ', 'SS')"
    cases = " ".join(f"WHEN {u} = '{k}' THEN '{v}'" for k, v in renames.items())
    return f"CASE {cases} ELSE {u} END"


_STATUS = _cleanse("last_status", {"DELIVRD": "DELIVERED"})
_ORIGIN = _cleanse("pos_origin", {"JKT": "JAKARTA", "BDG": "BANDUNG"})
_DEST = _cleanse("pos_destination", {"JKT": "JAKARTA", "BDG": "BANDUNG"})

CLEANSED_SNAPSHOTS = f"""
SELECT run_id, id, customer_id, {_STATUS} AS last_status, {_ORIGIN} AS pos_origin,
       {_DEST} AS pos_destination
FROM shipment_snapshots
"""

LIVE_SHIPMENTS = "SELECT * FROM shipments_dwh WHERE deleted_at IS NULL"

PLACE_PROFILE = f"""
WITH both_cols AS (
  SELECT pos_origin AS raw, {_ORIGIN} AS place, 1 AS o, 0 AS d FROM shipment_snapshots
  UNION ALL
  SELECT pos_destination, {_DEST}, 0, 1 FROM shipment_snapshots)
SELECT place, sum(o)::BIGINT AS origin_rows, sum(d)::BIGINT AS destination_rows,
       (count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END))::BIGINT AS raw_spellings
FROM both_cols GROUP BY place
"""

REPEATED_SNAPSHOT_KEYS = """
SELECT run_id, id, count(*)::BIGINT AS total_rows,
       count(DISTINCT (customer_id, last_status, pos_origin, pos_destination))::BIGINT AS distinct_rows,
       count(DISTINCT (customer_id, last_status, pos_origin, pos_destination)) > 1 AS conflicting
FROM shipment_snapshots GROUP BY run_id, id HAVING count(*) >= 2
"""

# Per run: distinct rows and rule violations, then each run's outcome.
_RUN_RULES = f"""
rows_ AS (SELECT DISTINCT run_id, id, customer_id, last_status, pos_origin, pos_destination
          FROM shipment_snapshots),
cl AS (SELECT run_id, id, customer_id, {_STATUS} AS last_status, {_ORIGIN} AS pos_origin,
              {_DEST} AS pos_destination FROM rows_),
per_key AS (
  SELECT run_id, id, count(*) AS n,
         count(*) FILTER (WHERE customer_id IS NULL) AS nc,
         count(*) FILTER (WHERE length(last_status) > 20) AS ls,
         count(*) FILTER (WHERE length(pos_origin) > 50) AS lo,
         count(*) FILTER (WHERE length(pos_destination) > 50) AS ld
  FROM cl GROUP BY run_id, id),
per_run AS (
  SELECT run_id, sum(n) AS snapshot_rows,
         count(*) FILTER (WHERE n > 1 AND id IS NOT NULL) AS dup,
         sum(CASE WHEN id IS NULL THEN n ELSE 0 END) AS nid,
         sum(nc) AS nc, sum(ls) AS ls, sum(lo) AS lo, sum(ld) AS ld
  FROM per_key GROUP BY run_id),
runs AS (
  SELECT r.run_id, r.run_ts, make_timestamp(epoch_us(r.run_ts)) AS run_t,
         coalesce(p.snapshot_rows, 0)::BIGINT AS snapshot_rows,
         CASE WHEN coalesce(p.snapshot_rows, 0) = 0 THEN 'empty'
              WHEN p.dup + p.nid + p.nc + p.ls + p.lo + p.ld > 0 THEN 'rejected'
              ELSE 'applied' END AS outcome
  FROM shipment_runs r LEFT JOIN per_run p USING (run_id)),
applied AS (SELECT run_id, run_ts, run_t, row_number() OVER (ORDER BY run_id) AS seq
            FROM runs WHERE outcome = 'applied'),
n_applied AS (SELECT count(*) AS n, min(run_t) AS t1, min(run_id) AS r1 FROM applied)
"""

SNAPSHOT_RULE_VIOLATIONS = f"""
WITH {_RUN_RULES}
SELECT run_id, rule, "column", violations::BIGINT AS violations FROM (
  SELECT run_id, 'duplicate_key' AS rule, 'id' AS "column", dup AS violations FROM per_run
  UNION ALL SELECT run_id, 'not_null', 'id', nid FROM per_run
  UNION ALL SELECT run_id, 'not_null', 'customer_id', nc FROM per_run
  UNION ALL SELECT run_id, 'max_length', 'last_status', ls FROM per_run
  UNION ALL SELECT run_id, 'max_length', 'pos_origin', lo FROM per_run
  UNION ALL SELECT run_id, 'max_length', 'pos_destination', ld FROM per_run)
"""

TARGET_RULE_VIOLATIONS = """
SELECT * FROM (
  SELECT 'duplicate_key' AS rule, 'id' AS "column",
         (SELECT count(*) FROM (SELECT id FROM shipments_dwh GROUP BY id HAVING count(*) > 1))::BIGINT
         AS violations
  UNION ALL SELECT 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shipments_dwh
  UNION ALL SELECT 'not_null', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM shipments_dwh
  UNION ALL SELECT 'not_null', 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM shipments_dwh
  UNION ALL SELECT 'max_length', 'last_status', count(*) FILTER (WHERE length(last_status) > 20) FROM shipments_dwh
  UNION ALL SELECT 'max_length', 'pos_origin', count(*) FILTER (WHERE length(pos_origin) > 50) FROM shipments_dwh
  UNION ALL SELECT 'max_length', 'pos_destination', count(*) FILTER (WHERE length(pos_destination) > 50) FROM shipments_dwh
  UNION ALL SELECT 'time_order', 'updated_at', count(*) FILTER (WHERE updated_at < created_at) FROM shipments_dwh
  UNION ALL SELECT 'time_order', 'deleted_at', count(*) FILTER (WHERE deleted_at < created_at) FROM shipments_dwh)
"""

LATEST_EXTRACT = """
SELECT s.id, s.customer_id, s.last_status, s.pos_origin, s.pos_destination, r.run_ts AS snapshot_ts
FROM shipment_snapshots s JOIN shipment_runs r USING (run_id)
WHERE run_id = (SELECT max(run_id) FROM shipment_runs)
"""

# One run (the latest) applied to the table; ``{touch}`` decides updated_at.
_ONE_RUN = f"""
WITH {_RUN_RULES},
this AS (SELECT * FROM runs WHERE run_id = (SELECT max(run_id) FROM shipment_runs)),
snap AS (SELECT c.* FROM cl c JOIN this USING (run_id)),
merged AS (
  SELECT coalesce(t.id, s.id) AS id,
    CASE WHEN s.id IS NOT NULL THEN s.customer_id ELSE t.customer_id END AS customer_id,
    CASE WHEN s.id IS NOT NULL THEN s.last_status ELSE t.last_status END AS last_status,
    CASE WHEN s.id IS NOT NULL THEN s.pos_origin ELSE t.pos_origin END AS pos_origin,
    CASE WHEN s.id IS NOT NULL THEN s.pos_destination ELSE t.pos_destination END AS pos_destination,
    CASE WHEN t.id IS NOT NULL THEN t.created_at ELSE (SELECT run_t FROM this) END AS created_at,
    CASE WHEN s.id IS NULL THEN t.updated_at
         WHEN {{touch}} THEN (SELECT run_t FROM this) ELSE t.updated_at END AS updated_at,
    CASE WHEN s.id IS NOT NULL THEN NULL
         WHEN {{deletes}} THEN coalesce(t.deleted_at, (SELECT run_t FROM this))
         ELSE t.deleted_at END AS deleted_at
  FROM shipments_dwh t FULL OUTER JOIN snap s ON t.id = s.id)
SELECT * FROM merged WHERE (SELECT outcome FROM this) = 'applied'
UNION ALL
SELECT * FROM shipments_dwh WHERE (SELECT outcome FROM this) <> 'applied'
"""

_CHANGED = ("t.id IS NULL OR t.deleted_at IS NOT NULL"
            " OR t.customer_id IS DISTINCT FROM s.customer_id"
            " OR t.last_status IS DISTINCT FROM s.last_status"
            " OR t.pos_origin IS DISTINCT FROM s.pos_origin"
            " OR t.pos_destination IS DISTINCT FROM s.pos_destination")

SYNC_LATEST_SNAPSHOT = _ONE_RUN.format(touch="TRUE", deletes="TRUE")
SYNC_LATEST_SNAPSHOT_CHANGED_TOUCH = _ONE_RUN.format(touch=_CHANGED, deletes="TRUE")
UPSERT_LATEST_SNAPSHOT = _ONE_RUN.format(touch="TRUE", deletes="FALSE")

SOFT_DELETE_LATEST_SNAPSHOT = """
WITH this AS (SELECT run_id, make_timestamp(epoch_us(run_ts)) AS run_t FROM shipment_runs
              WHERE run_id = (SELECT max(run_id) FROM shipment_runs)),
ids AS (SELECT DISTINCT id FROM shipment_snapshots WHERE run_id = (SELECT run_id FROM this)
        AND id IS NOT NULL),
nonempty AS (SELECT count(*) > 0 AS ok FROM shipment_snapshots WHERE run_id = (SELECT run_id FROM this))
SELECT d.id, d.customer_id, d.last_status, d.pos_origin, d.pos_destination, d.created_at, d.updated_at,
       CASE WHEN d.deleted_at IS NULL AND i.id IS NULL AND (SELECT ok FROM nonempty)
            THEN (SELECT run_t FROM this) ELSE d.deleted_at END AS deleted_at
FROM shipments_dwh d LEFT JOIN ids i ON d.id = i.id
"""

RECONCILE_FIRST_SNAPSHOT = f"""
WITH snap AS (SELECT DISTINCT id, customer_id, {_STATUS} AS last_status, {_ORIGIN} AS pos_origin,
                     {_DEST} AS pos_destination
              FROM shipment_snapshots WHERE run_id = (SELECT min(run_id) FROM shipment_runs)),
j AS (SELECT coalesce(t.id, s.id) AS id, t.id IS NOT NULL AS in_t, s.id IS NOT NULL AS in_s,
             t.deleted_at IS NOT NULL AS deleted,
             (t.customer_id IS DISTINCT FROM s.customer_id OR t.last_status IS DISTINCT FROM s.last_status
              OR t.pos_origin IS DISTINCT FROM s.pos_origin
              OR t.pos_destination IS DISTINCT FROM s.pos_destination) AS differs
      FROM shipments_dwh t FULL OUTER JOIN snap s ON t.id = s.id),
per_id AS (SELECT id, bool_or(in_t) AS in_t, bool_or(in_s) AS in_s, bool_or(deleted) AS deleted,
                  bool_or(differs AND in_t AND in_s) AS differs FROM j GROUP BY id)
SELECT id, issue FROM (
  SELECT id, CASE WHEN NOT in_t THEN 'missing_in_target'
                  WHEN in_s AND deleted THEN 'deleted_in_target'
                  WHEN NOT in_s AND NOT deleted THEN 'absent_from_source'
                  WHEN in_s AND differs THEN 'data_differs' END AS issue FROM per_id)
WHERE issue IS NOT NULL
"""

# Every applied run folded into the table, stated per key: the last applied
# run holding the key decides its row; the next applied run deleted it.
_HISTORY = f"""
{_RUN_RULES},
pres AS (SELECT c.*, a.seq, a.run_t, a.run_ts FROM cl c JOIN applied a USING (run_id)),
nb AS (SELECT p.*, lag(seq) OVER w AS prev_seq, lead(seq) OVER w AS next_seq,
              lag(customer_id) OVER w AS p_customer_id, lag(last_status) OVER w AS p_last_status,
              lag(pos_origin) OVER w AS p_pos_origin, lag(pos_destination) OVER w AS p_pos_destination,
              min(run_t) OVER (PARTITION BY id) AS first_t
       FROM pres p WINDOW w AS (PARTITION BY id ORDER BY seq)),
final AS (
  SELECT coalesce(l.id, d.id) AS id,
    CASE WHEN l.id IS NOT NULL THEN l.customer_id ELSE d.customer_id END AS customer_id,
    CASE WHEN l.id IS NOT NULL THEN l.last_status ELSE d.last_status END AS last_status,
    CASE WHEN l.id IS NOT NULL THEN l.pos_origin ELSE d.pos_origin END AS pos_origin,
    CASE WHEN l.id IS NOT NULL THEN l.pos_destination ELSE d.pos_destination END AS pos_destination,
    CASE WHEN l.id IS NOT NULL AND d.id IS NOT NULL THEN d.created_at
         WHEN l.id IS NOT NULL THEN l.first_t ELSE d.created_at END AS created_at,
    CASE WHEN l.id IS NOT NULL THEN l.run_t ELSE d.updated_at END AS updated_at,
    CASE WHEN l.id IS NOT NULL THEN nx.run_t
         ELSE coalesce(d.deleted_at, (SELECT t1 FROM n_applied)) END AS deleted_at
  FROM (SELECT * FROM nb WHERE next_seq IS NULL) l
  FULL OUTER JOIN shipments_dwh d ON l.id = d.id
  LEFT JOIN applied nx ON nx.seq = l.seq + 1),
ev_presence AS (
  SELECT b.run_id, b.id, b.run_t AS changed_at, b.last_status,
    CASE WHEN b.prev_seq = b.seq - 1 THEN 'update' WHEN b.prev_seq IS NOT NULL THEN 'revive'
         WHEN d.id IS NULL THEN 'insert' WHEN d.deleted_at IS NOT NULL THEN 'revive'
         WHEN b.seq > 1 THEN 'revive' ELSE 'update' END AS change_type,
    CASE WHEN b.prev_seq IS NOT NULL THEN b.p_last_status ELSE d.last_status END AS before_status,
    CASE WHEN b.prev_seq IS NOT NULL THEN
           (b.p_customer_id IS DISTINCT FROM b.customer_id OR b.p_last_status IS DISTINCT FROM b.last_status
            OR b.p_pos_origin IS DISTINCT FROM b.pos_origin
            OR b.p_pos_destination IS DISTINCT FROM b.pos_destination)
         ELSE (d.customer_id IS DISTINCT FROM b.customer_id OR d.last_status IS DISTINCT FROM b.last_status
               OR d.pos_origin IS DISTINCT FROM b.pos_origin
               OR d.pos_destination IS DISTINCT FROM b.pos_destination) END AS differs,
    CASE WHEN b.prev_seq IS NOT NULL AND b.prev_seq <> b.seq - 1 THEN pn.run_t
         WHEN b.prev_seq IS NULL AND d.deleted_at IS NOT NULL THEN d.deleted_at
         WHEN b.prev_seq IS NULL AND d.id IS NOT NULL AND b.seq > 1 THEN (SELECT t1 FROM n_applied)
         END AS cleared_deleted_at
  FROM nb b LEFT JOIN shipments_dwh d ON b.id = d.id
  LEFT JOIN applied pn ON pn.seq = b.prev_seq + 1),
events AS (
  SELECT run_id, id, change_type, changed_at, last_status, before_status,
         CASE WHEN change_type = 'update' THEN differs ELSE TRUE END AS data_changed, cleared_deleted_at
  FROM ev_presence
  UNION ALL
  SELECT nx.run_id, b.id, 'delete', nx.run_t, b.last_status, b.last_status, TRUE, NULL
  FROM nb b JOIN applied nx ON nx.seq = b.seq + 1
  WHERE b.next_seq IS NULL OR b.next_seq <> b.seq + 1
  UNION ALL
  SELECT (SELECT r1 FROM n_applied), d.id, 'delete', (SELECT t1 FROM n_applied), d.last_status,
         d.last_status, TRUE, NULL
  FROM shipments_dwh d
  WHERE d.deleted_at IS NULL AND (SELECT n FROM n_applied) > 0
    AND NOT EXISTS (SELECT 1 FROM pres p WHERE p.id = d.id AND p.seq = 1))
"""

REPLAYED_SHIPMENTS = f"WITH {_HISTORY} SELECT * FROM final"

CUSTOMER_ACTIVITY = f"""WITH {_HISTORY}
SELECT customer_id, count(*) FILTER (WHERE deleted_at IS NULL)::BIGINT AS live,
       count(*) FILTER (WHERE deleted_at IS NULL AND last_status = 'DELIVERED')::BIGINT AS delivered,
       count(*) FILTER (WHERE deleted_at IS NOT NULL)::BIGINT AS deleted
FROM final GROUP BY customer_id"""

ROUTE_COUNTS = f"""WITH {_HISTORY}
SELECT pos_origin, pos_destination, count(*)::BIGINT AS shipments,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM final WHERE deleted_at IS NULL GROUP BY pos_origin, pos_destination"""

TOP_CUSTOMERS = f"""WITH {_HISTORY},
c AS (SELECT customer_id, count(*)::BIGINT AS live FROM final WHERE deleted_at IS NULL GROUP BY customer_id)
SELECT * FROM (SELECT row_number() OVER (ORDER BY live DESC, customer_id)::INTEGER AS rank, customer_id, live
               FROM c) WHERE rank <= 10"""

OPEN_BACKLOG = f"""WITH {_HISTORY}
SELECT pos_origin, last_status, count(*)::BIGINT AS shipments, min(created_at) AS oldest_created_at
FROM final WHERE deleted_at IS NULL AND last_status IS DISTINCT FROM 'DELIVERED'
GROUP BY pos_origin, last_status"""

SYNC_COUNTS = f"""WITH {_HISTORY},
c AS (SELECT run_id, count(*) FILTER (WHERE change_type = 'insert') AS inserted,
             count(*) FILTER (WHERE change_type IN ('update', 'revive')) AS updated,
             count(*) FILTER (WHERE change_type = 'revive') AS revived,
             count(*) FILTER (WHERE change_type = 'delete') AS soft_deleted
      FROM events GROUP BY run_id)
SELECT r.run_id, r.outcome, r.snapshot_rows, coalesce(c.inserted, 0)::BIGINT AS inserted,
       coalesce(c.updated, 0)::BIGINT AS updated, coalesce(c.revived, 0)::BIGINT AS revived,
       coalesce(c.soft_deleted, 0)::BIGINT AS soft_deleted
FROM runs r LEFT JOIN c USING (run_id)"""

CHANGE_FEED = f"""WITH {_HISTORY}
SELECT run_id, id, change_type, last_status, changed_at FROM events WHERE data_changed"""

REVIVALS = f"""WITH {_HISTORY}
SELECT run_id, id, cleared_deleted_at AS deleted_at, changed_at AS revived_at
FROM events WHERE change_type = 'revive'"""

STATUS_HOURS = f"""WITH {_HISTORY}
SELECT id, last_status, count(*)::BIGINT AS snapshots, min(run_id)::INTEGER AS first_run,
       max(run_id)::INTEGER AS last_run
FROM pres GROUP BY id, last_status"""

STATUS_TRANSITIONS = f"""WITH {_HISTORY}
SELECT run_id, p_last_status AS from_status, last_status AS to_status, count(*)::BIGINT AS shipments
FROM nb WHERE prev_seq = seq - 1 AND p_last_status <> last_status
GROUP BY run_id, p_last_status, last_status"""

# Live rows per status after every run: the starting live rows plus every
# change up to and including the run (+1 for the status a row takes, -1 for
# the status it leaves).
STATUS_BY_RUN = f"""WITH {_HISTORY},
ordered AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS idx FROM runs),
changes AS (
  SELECT o.idx, e.last_status AS status, 1 AS d
  FROM events e JOIN ordered o USING (run_id) WHERE e.change_type IN ('insert', 'revive', 'update')
  UNION ALL
  SELECT o.idx, e.before_status, -1
  FROM events e JOIN ordered o USING (run_id) WHERE e.change_type = 'update'
  UNION ALL
  SELECT o.idx, e.last_status, -1
  FROM events e JOIN ordered o USING (run_id) WHERE e.change_type = 'delete'
  UNION ALL
  SELECT 0, last_status, 1 FROM shipments_dwh WHERE deleted_at IS NULL)
SELECT o.run_id, c.status AS last_status, sum(c.d)::BIGINT AS shipments
FROM ordered o JOIN changes c ON c.idx <= o.idx
GROUP BY o.run_id, c.status HAVING sum(c.d) > 0"""

VERSION_HISTORY = f"""WITH {_HISTORY},
marked AS (
  SELECT *, CASE WHEN prev_seq IS NULL OR prev_seq <> seq - 1
                   OR p_customer_id IS DISTINCT FROM customer_id OR p_last_status IS DISTINCT FROM last_status
                   OR p_pos_origin IS DISTINCT FROM pos_origin
                   OR p_pos_destination IS DISTINCT FROM pos_destination THEN 1 ELSE 0 END AS start
  FROM nb),
numbered AS (SELECT *, sum(start) OVER (PARTITION BY id ORDER BY seq) AS v FROM marked),
versions AS (SELECT id, v, min(seq) AS s0, max(seq) AS s1 FROM numbered GROUP BY id, v)
SELECT ver.id, f.run_ts AS valid_from, nx.run_ts AS valid_to, f.customer_id, f.last_status,
       f.pos_origin, f.pos_destination
FROM versions ver JOIN numbered f ON f.id = ver.id AND f.seq = ver.s0
LEFT JOIN applied nx ON nx.seq = ver.s1 + 1"""

# A shipment's first run as delivered, timed from its first load.
_TIMED = f"""{_HISTORY},
start AS (SELECT id, created_at, {_STATUS} AS status FROM shipments_dwh),
first_ AS (SELECT * FROM nb WHERE last_status = 'DELIVERED'
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
timed AS (SELECT f.pos_origin, f.pos_destination,
                 epoch_us(f.run_t - coalesce(s.created_at, f.first_t)) / 3.6e9 AS hours
          FROM first_ f LEFT JOIN start s USING (id)
          WHERE CASE WHEN s.id IS NULL THEN f.prev_seq IS NOT NULL ELSE s.status <> 'DELIVERED' END)"""

DELIVERY_HOURS = f"""WITH {_TIMED}
SELECT pos_origin, pos_destination, count(*)::BIGINT AS deliveries, median(hours) AS median_hours,
       max(hours) AS longest_hours
FROM timed GROUP BY pos_origin, pos_destination"""

# Open shipments older than the smallest duration that covers nine in ten deliveries of their route.
OVERDUE_SHIPMENTS = f"""WITH {_TIMED},
usual AS (SELECT pos_origin, pos_destination, min(hours) AS usual_hours
          FROM (SELECT *, count(*) OVER (PARTITION BY pos_origin, pos_destination ORDER BY hours) AS upto,
                       count(*) OVER (PARTITION BY pos_origin, pos_destination) AS n FROM timed)
          WHERE upto * 10 >= n * 9 GROUP BY pos_origin, pos_destination),
open_ AS (SELECT *, epoch_us((SELECT max_by(run_t, run_id) FROM runs) - created_at) / 3.6e9 AS waiting_hours
          FROM final WHERE deleted_at IS NULL AND last_status IS DISTINCT FROM 'DELIVERED')
SELECT id, pos_origin, pos_destination, last_status, waiting_hours, usual_hours
FROM open_ JOIN usual USING (pos_origin, pos_destination) WHERE waiting_hours > usual_hours"""

# Spellings borne by the same ends of shipments, joined over any number of steps.
PLACE_SYNONYMS = f"""WITH RECURSIVE borne AS (
  SELECT DISTINCT * FROM (
    SELECT id, 'origin' AS side, {_ORIGIN} AS place FROM shipment_snapshots
    UNION ALL SELECT id, 'destination', {_DEST} FROM shipment_snapshots)
  WHERE place NOT IN ('UNKNOWN', '') AND id IS NOT NULL),
counts AS (SELECT place, count(*)::BIGINT AS ends FROM borne GROUP BY place),
links AS (
  SELECT a.place AS a, b.place AS b
  FROM borne a JOIN borne b ON a.id = b.id AND a.side = b.side AND a.place <> b.place
  JOIN counts ca ON ca.place = a.place JOIN counts cb ON cb.place = b.place
  GROUP BY a.place, b.place HAVING count(*) * 20 >= least(any_value(ca.ends), any_value(cb.ends))),
reach AS (
  SELECT place, place AS other FROM counts
  UNION SELECT r.place, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT r.place, any_value(own.ends) AS ends, first(r.other ORDER BY c.ends DESC, r.other) AS group_place
FROM reach r JOIN counts c ON c.place = r.other JOIN counts own ON own.place = r.place GROUP BY r.place"""
