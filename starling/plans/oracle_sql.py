"""Reference SQL of the jobs, for testing them against an independent engine.

Each text is plain SQL over the tables registered as views under their own
names (reviews, holdout, review_lines, businesses, minhash_family) and runs
unchanged in DuckDB. It states what a job returns in the most direct way
(window ranking, self-joins over all pairs, two-pass Pearson) rather than how
the Spark job computes it, so agreement is evidence for both.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared parts

TRAIN_CTE = """
train AS (
  SELECT user_id, business_id, stars, rated_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, business_id
      ORDER BY rated_at DESC, loaded_at DESC, review_id DESC) AS rn
    FROM reviews
    WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 1 AND stars <= 5)
  WHERE rn = 1)"""

TARGETS_CTE = """
targets AS (SELECT user_id, business_id, max(stars) AS stars FROM holdout GROUP BY user_id, business_id)"""

KNOWN_CTE = """
known AS (
  SELECT user_id, business_id FROM targets
  WHERE user_id IN (SELECT user_id FROM train) AND business_id IN (SELECT business_id FROM train))"""

INTERACTIONS_CTE = """
inter AS (SELECT DISTINCT user_id, business_id FROM reviews),
raters AS (SELECT business_id, count(*) AS n FROM inter GROUP BY business_id)"""

LINES_CTE = r"""
lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM review_lines),
cut AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f,
         trim(string_split(line, ',')[3], ' ' || chr(9) || chr(13)) AS st
  FROM lines),
cls AS (
  SELECT *,
    regexp_full_match(line, '\s*') AS blank,
    (f[1] = 'user_id' OR coalesce(f[2] = 'business_id', false)) AS header,
    CASE
      WHEN len(f) < 3 THEN 'too_few_fields'
      WHEN f[1] = '' OR f[2] = '' THEN 'empty_id'
      WHEN NOT regexp_full_match(st, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_stars'
      WHEN CAST(st AS DOUBLE) < 1 OR CAST(st AS DOUBLE) > 5 THEN 'stars_out_of_range'
    END AS reason
  FROM cut)"""


def _pearson_sql(co: str, key: str) -> str:
    """Two-pass Pearson over co-rating rows ``co`` (key columns, x, y) grouped by ``key``."""
    return f"""
    (SELECT {key}, count(*) AS support,
            sum(dx * dy) AS sxy, sum(dx * dx) AS sxx, sum(dy * dy) AS syy
     FROM (SELECT c.*, c.x - m.mx AS dx, c.y - m.my AS dy
           FROM {co} c JOIN (SELECT {key}, avg(x) AS mx, avg(y) AS my FROM {co} GROUP BY {key}) m
           USING ({key}))
     GROUP BY {key})"""


WEIGHT_EXPR = "CASE WHEN sxx = 0 OR syy = 0 THEN 0.0 ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END"

ITEM_WEIGHTS_CTE = f"""
pop AS (SELECT business_id FROM train GROUP BY business_id HAVING count(*) >= 30),
ico AS (
  SELECT a.business_id AS i, b.business_id AS j, a.user_id, a.stars AS x, b.stars AS y
  FROM train a JOIN train b ON a.user_id = b.user_id
  WHERE a.business_id IN (SELECT business_id FROM pop) AND b.business_id IN (SELECT business_id FROM pop)),
iw AS (
  SELECT i, j, support, {WEIGHT_EXPR} AS weight
  FROM {_pearson_sql("ico", "i, j")} WHERE support >= 30)"""

USER_WEIGHTS_CTE = f"""
needed AS (
  SELECT DISTINCT k.user_id AS u, r.user_id AS v
  FROM known k JOIN train r ON r.business_id = k.business_id),
uco AS (
  SELECT n.u, n.v, a.business_id, a.stars AS x, b.stars AS y
  FROM needed n JOIN train a ON a.user_id = n.u
  JOIN train b ON b.user_id = n.v AND b.business_id = a.business_id),
uw AS (SELECT u, v, support, {WEIGHT_EXPR} AS weight FROM {_pearson_sql("uco", "u, v")})"""

USER_SCORES_CTE = """
umean AS (SELECT user_id, avg(stars) AS m FROM train GROUP BY user_id),
unb AS (
  SELECT k.user_id, k.business_id, w.weight, r.stars - um.m AS dev
  FROM known k JOIN train r ON r.business_id = k.business_id
  JOIN uw w ON w.u = k.user_id AND w.v = r.user_id
  JOIN umean um ON um.user_id = r.user_id),
uscores AS (
  SELECT k.user_id, k.business_id, count(unb.weight) AS n_neighbours,
         coalesce(sum(unb.weight * unb.dev), 0.0) AS num, coalesce(sum(abs(unb.weight)), 0.0) AS den
  FROM known k LEFT JOIN unb USING (user_id, business_id)
  GROUP BY k.user_id, k.business_id)"""

ITEM_SCORES_CTE = """
inb AS (
  SELECT k.user_id, k.business_id, w.weight, h.stars
  FROM known k JOIN train h ON h.user_id = k.user_id
  JOIN iw w ON w.i = k.business_id AND w.j = h.business_id),
iscores AS (
  SELECT k.user_id, k.business_id, count(inb.weight) AS n_neighbours,
         coalesce(sum(inb.weight * inb.stars), 0.0) AS num, coalesce(sum(abs(inb.weight)), 0.0) AS den
  FROM known k LEFT JOIN inb USING (user_id, business_id)
  GROUP BY k.user_id, k.business_id)"""

_MODEL_OK = (
    "s.n_neighbours > 0 AND abs(s.num) > 1e-9 AND s.den <> 0 "
    "AND {raw} >= 1 - 1e-9 AND {raw} <= 5 + 1e-9"
)

USER_PREDICTIONS_CTE = f"""
upred AS (
  SELECT t.user_id, t.business_id,
    CASE WHEN um.m IS NULL THEN 3.0
         WHEN {_MODEL_OK.format(raw="(um.m + s.num / s.den)")} THEN least(5.0, greatest(1.0, um.m + s.num / s.den))
         ELSE um.m END AS prediction,
    CASE WHEN um.m IS NULL THEN 'default'
         WHEN {_MODEL_OK.format(raw="(um.m + s.num / s.den)")} THEN 'model'
         ELSE 'mean' END AS source
  FROM targets t LEFT JOIN umean um USING (user_id) LEFT JOIN uscores s USING (user_id, business_id))"""

ITEM_PREDICTIONS_CTE = f"""
bmean AS (SELECT business_id, avg(stars) AS m FROM train GROUP BY business_id),
ipred AS (
  SELECT t.user_id, t.business_id,
    CASE WHEN bm.m IS NULL THEN 3.0
         WHEN {_MODEL_OK.format(raw="(s.num / s.den)")} THEN least(5.0, greatest(1.0, s.num / s.den))
         ELSE bm.m END AS prediction,
    CASE WHEN bm.m IS NULL THEN 'default'
         WHEN {_MODEL_OK.format(raw="(s.num / s.den)")} THEN 'model'
         ELSE 'mean' END AS source
  FROM targets t LEFT JOIN bmean bm USING (business_id) LEFT JOIN iscores s USING (user_id, business_id))"""

USER_CF_CTES = f"{TRAIN_CTE},{TARGETS_CTE},{KNOWN_CTE},{USER_WEIGHTS_CTE},{USER_SCORES_CTE},{USER_PREDICTIONS_CTE}"
ITEM_CF_CTES = f"{TRAIN_CTE},{TARGETS_CTE},{KNOWN_CTE},{ITEM_WEIGHTS_CTE},{ITEM_SCORES_CTE},{ITEM_PREDICTIONS_CTE}"


def _rmse_of(pred: str) -> str:
    return f"""
SELECT count(*) AS n, avg(power(t.stars - p.prediction, 2)) AS mse, sqrt(avg(power(t.stars - p.prediction, 2))) AS rmse
FROM targets t JOIN {pred} p USING (user_id, business_id) WHERE t.stars IS NOT NULL"""


SIGNATURES_CTE = f"""{INTERACTIONS_CTE},
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS x FROM (SELECT DISTINCT user_id FROM inter)),
modulus AS (SELECT count(*) AS m FROM users),
hk AS (
  SELECT i.business_id, f.k, min((f.a * u.x + f.b) % md.m) AS h
  FROM inter i JOIN users u USING (user_id) CROSS JOIN minhash_family f CROSS JOIN modulus md
  GROUP BY i.business_id, f.k),
sig AS (SELECT business_id, list(h ORDER BY k) AS signature FROM hk GROUP BY business_id),
bands AS (
  SELECT business_id, CAST(j AS INTEGER) AS band, [signature[2 * j - 1], signature[2 * j]] AS bucket
  FROM sig, range(1, 51) AS r(j)),
cand AS (
  SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, CAST(count(*) AS INTEGER) AS n_bands
  FROM bands a JOIN bands b ON a.band = b.band AND a.bucket = b.bucket AND a.business_id < b.business_id
  GROUP BY 1, 2),
overlap AS (
  SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS common
  FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.business_id < b.business_id
  GROUP BY 1, 2),
cjac AS (
  SELECT c.business_id_1, c.business_id_2, coalesce(o.common, 0) AS common,
         coalesce(o.common, 0) / (n1.n + n2.n - coalesce(o.common, 0)) AS similarity
  FROM cand c LEFT JOIN overlap o USING (business_id_1, business_id_2)
  JOIN raters n1 ON n1.business_id = c.business_id_1 JOIN raters n2 ON n2.business_id = c.business_id_2),
exact AS (
  SELECT o.business_id_1, o.business_id_2, o.common / (n1.n + n2.n - o.common) AS similarity
  FROM overlap o JOIN raters n1 ON n1.business_id = o.business_id_1 JOIN raters n2 ON n2.business_id = o.business_id_2
  WHERE o.common / (n1.n + n2.n - o.common) >= 0.5),
lsh AS (SELECT business_id_1, business_id_2, similarity FROM cjac WHERE similarity >= 0.5)"""

# ---------------------------------------------------------------- the texts

DISTINCT_USERS = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT business_id) AS n_businesses FROM reviews GROUP BY user_id"""

DISTINCT_BUSINESSES = """
SELECT business_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_raters FROM reviews GROUP BY business_id"""

COUNT_IDS = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, business_id FROM reviews)) AS n_pairs
FROM reviews"""

_DICTS = f"""WITH {TRAIN_CTE},{TARGETS_CTE},
ud AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS idx
       FROM (SELECT user_id FROM train UNION SELECT user_id FROM targets)),
bd AS (SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) AS INTEGER) AS idx
       FROM (SELECT business_id FROM train UNION SELECT business_id FROM targets))"""

USER_DICTIONARY = f"{_DICTS} SELECT user_id, idx FROM ud"
BUSINESS_DICTIONARY = f"{_DICTS} SELECT business_id, idx FROM bd"
ENCODE_RATINGS = f"""{_DICTS}
SELECT ud.idx AS user_idx, bd.idx AS business_idx, t.stars
FROM train t JOIN ud USING (user_id) JOIN bd USING (business_id)"""
DECODE_IDS = f"WITH {TRAIN_CTE} SELECT user_id, business_id, stars FROM train"

TRAIN_RATINGS = f"WITH {TRAIN_CTE} SELECT user_id, business_id, stars, rated_at FROM train"
INTERACTIONS = "SELECT DISTINCT user_id, business_id FROM reviews"
USER_MEANS = f"WITH {TRAIN_CTE} SELECT user_id, count(*) AS n, avg(stars) AS mean FROM train GROUP BY user_id"
BUSINESS_MEANS = f"WITH {TRAIN_CTE} SELECT business_id, count(*) AS n, avg(stars) AS mean FROM train GROUP BY business_id"
CENTRED_RATINGS = f"""WITH {TRAIN_CTE}
SELECT user_id, business_id, stars, stars - avg(stars) OVER (PARTITION BY user_id) AS deviation FROM train"""
BUSINESS_RATER_SETS = """
SELECT business_id, list_sort(list(DISTINCT user_id)) AS users, count(DISTINCT user_id) AS n_raters
FROM reviews GROUP BY business_id"""

DROP_HEADER_ROWS = f"WITH {LINES_CTE} SELECT file_name, line_no, line FROM cls WHERE NOT header"
PARSE_REVIEW_LINES = f"""WITH {LINES_CTE}
SELECT file_name, line_no, f[1] AS user_id, f[2] AS business_id, CAST(st AS DOUBLE) AS stars
FROM cls WHERE NOT blank AND NOT header AND reason IS NULL"""
QUARANTINE_REVIEW_LINES = f"""WITH {LINES_CTE}
SELECT file_name, line_no, line, reason FROM cls WHERE NOT blank AND NOT header AND reason IS NOT NULL"""

MERGE_INCOMING_RATINGS = f"""WITH {TRAIN_CTE},{LINES_CTE},
parsed AS (SELECT file_name, line_no, f[1] AS user_id, f[2] AS business_id, CAST(st AS DOUBLE) AS stars
           FROM cls WHERE NOT blank AND NOT header AND reason IS NULL),
inc AS (SELECT user_id, business_id, stars FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY file_name DESC, line_no DESC) AS rn
          FROM parsed) WHERE rn = 1)
SELECT user_id, business_id, coalesce(i.stars, t.stars) AS stars,
       CASE WHEN i.stars IS NOT NULL THEN 'incoming' ELSE 'reviews' END AS origin
FROM train t FULL OUTER JOIN inc i USING (user_id, business_id)"""

VALIDATE_REVIEWS = """
WITH c AS (
  SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE stars IS NULL) AS null_stars,
    count(*) FILTER (WHERE stars IS NOT NULL AND NOT (stars >= 1 AND stars <= 5)) AS stars_out_of_range,
    count(*) FILTER (WHERE stars >= 1 AND stars <= 5 AND stars <> floor(stars)) AS half_star,
    count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS unknown_business,
    count(*) FILTER (WHERE loaded_at > rated_at + INTERVAL 7 DAY) AS late_row
  FROM reviews),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM reviews)),
ids AS (SELECT count(DISTINCT review_id) AS n FROM reviews),
p AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, business_id FROM reviews))
SELECT 'null_stars' AS rule, null_stars AS n FROM c
UNION ALL SELECT 'stars_out_of_range', stars_out_of_range FROM c
UNION ALL SELECT 'half_star', half_star FROM c
UNION ALL SELECT 'duplicate_row', c.n_rows - d.n FROM c, d
UNION ALL SELECT 'reloaded_review', d.n - ids.n FROM d, ids
UNION ALL SELECT 'rerated_pair', ids.n - p.n FROM ids, p
UNION ALL SELECT 'unknown_business', unknown_business FROM c
UNION ALL SELECT 'late_row', late_row FROM c"""

UNKNOWN_BUSINESS_REVIEWS = """
SELECT business_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM reviews WHERE business_id NOT IN (SELECT business_id FROM businesses) GROUP BY business_id"""

COLD_START_TARGETS = f"""WITH {TRAIN_CTE},{TARGETS_CTE},
su AS (SELECT DISTINCT user_id FROM train), sb AS (SELECT DISTINCT business_id FROM train)
SELECT user_id, business_id,
  CASE WHEN user_id NOT IN (SELECT user_id FROM su) AND business_id NOT IN (SELECT business_id FROM sb) THEN 'both'
       WHEN user_id NOT IN (SELECT user_id FROM su) THEN 'user' ELSE 'business' END AS unseen
FROM targets
WHERE user_id NOT IN (SELECT user_id FROM su) OR business_id NOT IN (SELECT business_id FROM sb)"""

LEAKED_TARGETS = f"""WITH {TRAIN_CTE},{TARGETS_CTE}
SELECT user_id, business_id, tr.stars AS train_stars, t.stars AS label
FROM targets t JOIN train tr USING (user_id, business_id)"""

VALIDATE_HOLDOUT = f"""WITH {TRAIN_CTE},{TARGETS_CTE},
c AS (
  SELECT count(*) FILTER (WHERE stars IS NULL) AS null_label,
    count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM train)) AS unseen_user,
    count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM train)) AS unseen_business,
    count(*) FILTER (WHERE (user_id, business_id) IN (SELECT (user_id, business_id) FROM train)) AS in_train,
    count(*) FILTER (WHERE stars IS NOT NULL AND (stars < 1 OR stars > 5)) AS label_out_of_range
  FROM targets),
dup AS (SELECT (SELECT count(*) FROM holdout) - (SELECT count(*) FROM (SELECT DISTINCT * FROM holdout)) AS n)
SELECT 'null_label' AS rule, null_label AS n FROM c
UNION ALL SELECT 'duplicate_row', n FROM dup
UNION ALL SELECT 'unseen_user', unseen_user FROM c
UNION ALL SELECT 'unseen_business', unseen_business FROM c
UNION ALL SELECT 'in_train', in_train FROM c
UNION ALL SELECT 'label_out_of_range', label_out_of_range FROM c"""

BUSINESS_CORATINGS = f"""WITH {TRAIN_CTE}
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, a.user_id, a.stars AS x, b.stars AS y
FROM train a JOIN train b ON a.user_id = b.user_id AND a.business_id < b.business_id"""

BUSINESS_PEARSON_WEIGHTS = f"""WITH {TRAIN_CTE},{ITEM_WEIGHTS_CTE}
SELECT i AS business_id_1, j AS business_id_2, support, weight FROM iw WHERE i < j"""

USER_CORATINGS = f"""WITH {TRAIN_CTE},{TARGETS_CTE},{KNOWN_CTE},{USER_WEIGHTS_CTE}
SELECT u AS user_id_1, v AS user_id_2, business_id, x, y FROM uco"""

USER_PEARSON_WEIGHTS = f"""WITH {TRAIN_CTE},{TARGETS_CTE},{KNOWN_CTE},{USER_WEIGHTS_CTE}
SELECT u AS user_id_1, v AS user_id_2, support, weight FROM uw"""

USER_CF_SCORES = f"WITH {TRAIN_CTE},{TARGETS_CTE},{KNOWN_CTE},{USER_WEIGHTS_CTE},{USER_SCORES_CTE} SELECT * FROM uscores"
ITEM_CF_SCORES = f"WITH {TRAIN_CTE},{TARGETS_CTE},{KNOWN_CTE},{ITEM_WEIGHTS_CTE},{ITEM_SCORES_CTE} SELECT * FROM iscores"
PREDICT_USER_CF = f"WITH {USER_CF_CTES} SELECT * FROM upred"
PREDICT_ITEM_CF = f"WITH {ITEM_CF_CTES} SELECT * FROM ipred"
RMSE_USER_CF = f"WITH {USER_CF_CTES} {_rmse_of('upred')}"
RMSE_ITEM_CF = f"WITH {ITEM_CF_CTES} {_rmse_of('ipred')}"

RMSE_BY_SOURCE = f"""WITH {TRAIN_CTE},{TARGETS_CTE},{KNOWN_CTE},{USER_WEIGHTS_CTE},{USER_SCORES_CTE},
{USER_PREDICTIONS_CTE},{ITEM_WEIGHTS_CTE},{ITEM_SCORES_CTE},{ITEM_PREDICTIONS_CTE},
allp AS (SELECT 'user_cf' AS method, * FROM upred UNION ALL SELECT 'item_cf', * FROM ipred)
SELECT method, source, count(*) AS n, sqrt(avg(power(t.stars - p.prediction, 2))) AS rmse
FROM targets t JOIN allp p USING (user_id, business_id) WHERE t.stars IS NOT NULL
GROUP BY method, source"""

BASELINE_RMSE = f"""WITH {TRAIN_CTE},{TARGETS_CTE},
bm AS (SELECT business_id, avg(stars) AS m FROM train GROUP BY business_id),
um AS (SELECT user_id, avg(stars) AS m FROM train GROUP BY user_id),
lab AS (
  SELECT t.stars, 3.0 AS c, coalesce(bm.m, 3.0) AS b, coalesce(um.m, 3.0) AS u
  FROM targets t LEFT JOIN bm USING (business_id) LEFT JOIN um USING (user_id) WHERE t.stars IS NOT NULL)
SELECT 'constant' AS method, count(*) AS n, avg(power(stars - c, 2)) AS mse, sqrt(avg(power(stars - c, 2))) AS rmse FROM lab
UNION ALL SELECT 'business_mean', count(*), avg(power(stars - b, 2)), sqrt(avg(power(stars - b, 2))) FROM lab
UNION ALL SELECT 'user_mean', count(*), avg(power(stars - u, 2)), sqrt(avg(power(stars - u, 2))) FROM lab"""

BIAS_BASELINE_CLAMPED = f"""WITH {TRAIN_CTE},{TARGETS_CTE},
g AS (SELECT avg(stars) AS g FROM train),
um AS (SELECT user_id, avg(stars) AS m FROM train GROUP BY user_id),
bm AS (SELECT business_id, avg(stars) AS m FROM train GROUP BY business_id)
SELECT t.user_id, t.business_id,
  CASE WHEN um.m IS NULL OR bm.m IS NULL THEN 3.0 ELSE least(5.0, greatest(1.0, um.m + bm.m - g.g)) END AS prediction,
  CASE WHEN um.m IS NULL OR bm.m IS NULL THEN 'default' ELSE 'model' END AS source
FROM targets t LEFT JOIN um USING (user_id) LEFT JOIN bm USING (business_id) CROSS JOIN g"""

MINHASH_SIGNATURES = f"WITH {SIGNATURES_CTE} SELECT business_id, signature FROM sig"
LSH_BANDS = f"WITH {SIGNATURES_CTE} SELECT business_id, band, bucket FROM bands"
LSH_BUCKETS = f"""WITH {SIGNATURES_CTE}
SELECT band, bucket, list_sort(list(DISTINCT business_id)) AS businesses, count(DISTINCT business_id) AS n
FROM bands GROUP BY band, bucket HAVING count(DISTINCT business_id) >= 2"""
LSH_CANDIDATE_PAIRS = f"WITH {SIGNATURES_CTE} SELECT * FROM cand"
CANDIDATE_JACCARD = f"WITH {SIGNATURES_CTE} SELECT * FROM cjac"
SIMILAR_BUSINESSES_LSH = f"WITH {SIGNATURES_CTE} SELECT * FROM lsh"
SIMILAR_BUSINESSES_EXACT = f"WITH {SIGNATURES_CTE} SELECT * FROM exact"
BUSINESS_PAIR_OVERLAP = f"""WITH {INTERACTIONS_CTE},
overlap AS (
  SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS common
  FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.business_id < b.business_id
  GROUP BY 1, 2)
SELECT o.business_id_1, o.business_id_2, o.common, n1.n AS n_1, n2.n AS n_2,
       o.common / (n1.n + n2.n - o.common) AS similarity
FROM overlap o JOIN raters n1 ON n1.business_id = o.business_id_1 JOIN raters n2 ON n2.business_id = o.business_id_2"""
LSH_PRECISION_RECALL = f"""WITH {SIGNATURES_CTE},
j AS (SELECT l.similarity AS fs, e.similarity AS ts FROM lsh l FULL OUTER JOIN exact e USING (business_id_1, business_id_2)),
c AS (SELECT count(*) FILTER (WHERE fs IS NOT NULL AND ts IS NOT NULL AND abs(fs - ts) <= 1e-9) AS tp,
             count(*) FILTER (WHERE fs IS NOT NULL AND NOT (ts IS NOT NULL AND abs(fs - ts) <= 1e-9)) AS fp,
             count(*) FILTER (WHERE fs IS NULL) AS fn FROM j)
SELECT tp, fp, fn,
  CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall
FROM c"""
EXPORT_SIMILAR_PAIRS_CSV = f"""WITH {SIGNATURES_CTE}
SELECT 1 AS line_no, 'business_id_1, business_id_2, similarity' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY business_id_1, business_id_2),
       business_id_1 || ',' || business_id_2 || ',' || CAST(similarity AS VARCHAR)
FROM lsh"""

SIMILAR_BUSINESS_GROUPS = f"""WITH RECURSIVE {SIGNATURES_CTE},
edges AS (SELECT business_id_1 AS a, business_id_2 AS b FROM exact
          UNION SELECT business_id_2, business_id_1 FROM exact),
reach(v, w) AS (SELECT a, b FROM edges UNION SELECT r.v, e.b FROM reach r JOIN edges e ON e.a = r.w)
SELECT v AS business_id, min(w) AS group_id, count(DISTINCT w) AS group_size
FROM reach GROUP BY v"""


def _raw_lines(table: str) -> str:
    """The parsed lines of ``table``, without a carriage return at their end."""
    line = "CASE WHEN ends_with(line, chr(13)) THEN left(line, -1) ELSE line END AS line"
    return LINES_CTE.replace("line_no, line FROM review_lines", f"line_no, {line} FROM {table}")


_FILE_PAIRS = f"""SELECT DISTINCT f[1] AS user_id, f[2] AS business_id FROM (WITH {_raw_lines("train_lines")} SELECT * FROM cls)
WHERE NOT blank AND NOT header AND f[1] <> '' AND f[2] <> ''"""
SIMILAR_BUSINESSES_FROM_FILES = f"""WITH {SIGNATURES_CTE.replace("SELECT DISTINCT user_id, business_id FROM reviews", _FILE_PAIRS)}
SELECT * FROM lsh"""


def _file_ratings(table: str) -> str:
    """Latest rating of every pair named in ``table``; NULL where no line has a valid one."""
    return f"""SELECT DISTINCT ON (user_id, business_id) user_id, business_id, stars FROM (
    WITH {_raw_lines(table)}
    SELECT f[1] AS user_id, f[2] AS business_id, file_name, line_no,
           CASE WHEN reason IS NULL THEN TRY_CAST(st AS DOUBLE) END AS stars
    FROM cls WHERE NOT blank AND NOT header AND f[1] <> '' AND f[2] <> '')
  ORDER BY user_id, business_id, stars IS NULL, file_name DESC, line_no DESC"""


# Without the factor model's column, whose values are open.
PREDICT_FROM_RATING_FILES = f"""WITH
train AS (SELECT * FROM ({_file_ratings("train_lines")}) WHERE stars IS NOT NULL),
targets AS ({_file_ratings("target_lines")}),
{KNOWN_CTE},{USER_WEIGHTS_CTE},{USER_SCORES_CTE},{USER_PREDICTIONS_CTE},
{ITEM_WEIGHTS_CTE},{ITEM_SCORES_CTE},{ITEM_PREDICTIONS_CTE}
SELECT user_id, business_id, t.stars, u.prediction AS user_cf, i.prediction AS item_cf
FROM targets t JOIN upred u USING (user_id, business_id) JOIN ipred i USING (user_id, business_id)"""

REFRESH_PREDICTIONS = f"""
SELECT user_id, business_id, o.prediction AS old_prediction, o.source AS old_source, n.prediction, n.source
FROM (WITH {ITEM_CF_CTES} SELECT * FROM ipred) o
JOIN (WITH train AS ({MERGE_INCOMING_RATINGS}),{ITEM_CF_CTES[len(TRAIN_CTE) + 1:]} SELECT * FROM ipred) n
USING (user_id, business_id)"""

ORACLES = {
    "similar_businesses_from_files": SIMILAR_BUSINESSES_FROM_FILES,
    "distinct_users": DISTINCT_USERS,
    "distinct_businesses": DISTINCT_BUSINESSES,
    "count_ids": COUNT_IDS,
    "user_dictionary": USER_DICTIONARY,
    "business_dictionary": BUSINESS_DICTIONARY,
    "encode_ratings": ENCODE_RATINGS,
    "decode_ids": DECODE_IDS,
    "train_ratings": TRAIN_RATINGS,
    "interactions": INTERACTIONS,
    "user_means": USER_MEANS,
    "business_means": BUSINESS_MEANS,
    "centred_ratings": CENTRED_RATINGS,
    "business_rater_sets": BUSINESS_RATER_SETS,
    "drop_header_rows": DROP_HEADER_ROWS,
    "parse_review_lines": PARSE_REVIEW_LINES,
    "quarantine_review_lines": QUARANTINE_REVIEW_LINES,
    "merge_incoming_ratings": MERGE_INCOMING_RATINGS,
    "validate_reviews": VALIDATE_REVIEWS,
    "unknown_business_reviews": UNKNOWN_BUSINESS_REVIEWS,
    "cold_start_targets": COLD_START_TARGETS,
    "leaked_targets": LEAKED_TARGETS,
    "validate_holdout": VALIDATE_HOLDOUT,
    "business_coratings": BUSINESS_CORATINGS,
    "business_pearson_weights": BUSINESS_PEARSON_WEIGHTS,
    "user_coratings": USER_CORATINGS,
    "user_pearson_weights": USER_PEARSON_WEIGHTS,
    "user_cf_scores": USER_CF_SCORES,
    "item_cf_scores": ITEM_CF_SCORES,
    "predict_user_cf": PREDICT_USER_CF,
    "predict_item_cf": PREDICT_ITEM_CF,
    "rmse_user_cf": RMSE_USER_CF,
    "rmse_item_cf": RMSE_ITEM_CF,
    "rmse_by_source": RMSE_BY_SOURCE,
    "baseline_rmse": BASELINE_RMSE,
    "bias_baseline_clamped": BIAS_BASELINE_CLAMPED,
    "minhash_signatures": MINHASH_SIGNATURES,
    "lsh_bands": LSH_BANDS,
    "lsh_buckets": LSH_BUCKETS,
    "lsh_candidate_pairs": LSH_CANDIDATE_PAIRS,
    "candidate_jaccard": CANDIDATE_JACCARD,
    "candidate_bitmap_jaccard": CANDIDATE_JACCARD,
    "similar_businesses_lsh": SIMILAR_BUSINESSES_LSH,
    "similar_businesses_exact": SIMILAR_BUSINESSES_EXACT,
    "business_pair_overlap": BUSINESS_PAIR_OVERLAP,
    "lsh_precision_recall": LSH_PRECISION_RECALL,
    "export_similar_pairs_csv": EXPORT_SIMILAR_PAIRS_CSV,
    "similar_business_groups": SIMILAR_BUSINESS_GROUPS,
}
