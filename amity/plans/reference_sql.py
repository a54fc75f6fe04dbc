"""Reference SQL (DuckDB dialect) for reports whose result SQL can state exactly.

Each constant is a complete query over views named ``friend_list_lines``,
``profile_lines``, ``pair_lookups`` and ``friend_list_exports``. The tests run them on DuckDB and
compare with the Spark reports. They are written independently of the Spark
code paths (for example, shared friends come from a three-way join of arcs
rather than from list intersection), so that both must agree on meaning.
"""

from __future__ import annotations

# Relations shared by the queries below: parsed lines, arcs, edges, profiles, ages (as of 2019).
GRAPH_RELATIONS = r"""
WITH
fl_phys AS (
  SELECT DISTINCT ON (source_file, byte_offset) source_file, byte_offset, line, landed_at
  FROM friend_list_lines),
fl_tok AS (
  SELECT source_file, byte_offset, line, landed_at, string_split(line, chr(9)) AS fields,
         trim(string_split(line, chr(9))[1], ' ' || chr(13)) AS first,
         list_filter(list_transform(string_split(coalesce(string_split(line, chr(9))[2], ''), ','),
                                    lambda t: trim(t, ' ' || chr(13))),
                     lambda t: t <> '') AS entries
  FROM fl_phys),
fl_parsed AS (
  SELECT source_file, byte_offset, line, landed_at, first, entries,
    CASE WHEN regexp_full_match(line, '[ \r]*') THEN 'blank'
         WHEN len(fields) > 2 THEN 'extra_field'
         WHEN NOT (regexp_full_match(first, '[0-9]+') AND TRY_CAST(first AS BIGINT) IS NOT NULL)
           THEN 'bad_user_id'
         WHEN len(list_filter(entries, lambda t: NOT (regexp_full_match(t, '[0-9]+')
                                                   AND TRY_CAST(t AS BIGINT) IS NOT NULL))) > 0
           THEN 'bad_friend_id'
    END AS reason
  FROM fl_tok),
fl_valid AS (
  SELECT CAST(first AS BIGINT) AS user_id,
         list_transform(entries, lambda t: CAST(t AS BIGINT)) AS friends
  FROM fl_parsed WHERE reason IS NULL),
fl_users AS (SELECT DISTINCT user_id FROM fl_valid),
arcs AS (SELECT user_id, unnest(friends) AS friend_id FROM fl_valid),
darcs AS (SELECT DISTINCT user_id, friend_id FROM arcs),
lsizes AS (SELECT user_id, count(*) AS n FROM darcs GROUP BY user_id),
edges AS (
  SELECT a.user_id AS user_a, a.friend_id AS user_b
  FROM darcs a JOIN darcs b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
  WHERE a.user_id < a.friend_id),
nbrs AS (
  SELECT user_a AS user_id, user_b AS neighbor_id FROM edges
  UNION ALL SELECT user_b, user_a FROM edges),
rdeg AS (SELECT user_id, count(*) AS degree FROM nbrs GROUP BY user_id),
mutual AS (
  SELECT e.user_a, e.user_b, list_sort(list(x.friend_id)) AS mutual_friends
  FROM edges e
  JOIN darcs x ON x.user_id = e.user_a
  JOIN darcs y ON y.user_id = e.user_b AND y.friend_id = x.friend_id
  GROUP BY e.user_a, e.user_b),
pl_phys AS (
  SELECT DISTINCT ON (source_file, byte_offset) source_file, byte_offset, line, landed_at
  FROM profile_lines),
pl_tok AS (
  SELECT source_file, byte_offset, line, landed_at,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS fields
  FROM pl_phys),
pl_parsed AS (
  SELECT *, trim(fields[1], ' ') AS first,
    CASE WHEN regexp_full_match(line, '[ \r]*') THEN 'blank'
         WHEN len(fields) <> 10 THEN 'field_count'
         WHEN NOT (regexp_full_match(trim(fields[1], ' '), '[0-9]+')
                   AND TRY_CAST(trim(fields[1], ' ') AS BIGINT) IS NOT NULL) THEN 'bad_user_id'
    END AS reason
  FROM pl_tok),
pl_valid AS (
  SELECT source_file, byte_offset, CAST(first AS BIGINT) AS user_id,
         fields[2] AS first_name, fields[3] AS last_name, fields[4] AS street, fields[5] AS city,
         fields[6] AS state, fields[7] AS postal_code, fields[8] AS country,
         fields[9] AS user_name, fields[10] AS dob
  FROM pl_parsed WHERE reason IS NULL),
profiles AS (
  SELECT user_id, first_name, last_name, street, city, state, postal_code, country, user_name, dob
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                     ORDER BY source_file DESC, byte_offset DESC) AS rn
        FROM pl_valid)
  WHERE rn = 1),
ages AS (
  SELECT user_id, birth_year, 2019 - birth_year AS age FROM (
    SELECT user_id,
      CASE WHEN len(string_split(dob, '/')) = 3
                AND regexp_full_match(trim(string_split(dob, '/')[3], ' '), '[0-9]+')
           THEN TRY_CAST(trim(string_split(dob, '/')[3], ' ') AS INTEGER) END AS birth_year
    FROM profiles)),
averages AS (
  SELECT a.user_id, count(*) AS friend_count, count(g.age) AS known_ages,
         CAST(coalesce(sum(g.age), 0) AS BIGINT) AS age_sum,
         CAST(coalesce(sum(g.age), 0) AS DOUBLE) / count(*) AS avg_friend_age
  FROM arcs a LEFT JOIN ages g ON g.user_id = a.friend_id
  GROUP BY a.user_id),
ranking AS (
  SELECT row_number() OVER (ORDER BY v.avg_friend_age DESC, v.user_id) AS rank,
         v.user_id, p.street, p.city, p.state, v.avg_friend_age
  FROM averages v LEFT JOIN profiles p ON p.user_id = v.user_id),
lk AS (
  SELECT lookup_id, requested_at, received_at, person_a, person_b, requested_by,
    CASE WHEN regexp_full_match(trim(person_a, ' '), '[0-9]+')
         THEN TRY_CAST(trim(person_a, ' ') AS BIGINT) END AS id_a,
    CASE WHEN regexp_full_match(trim(person_b, ' '), '[0-9]+')
         THEN TRY_CAST(trim(person_b, ' ') AS BIGINT) END AS id_b
  FROM (SELECT DISTINCT ON (lookup_id) * FROM pair_lookups)),
lookups AS (
  SELECT *, id_a IS NOT NULL AND id_b IS NOT NULL AS valid,
    CASE WHEN id_a IS NOT NULL AND id_b IS NOT NULL THEN least(id_a, id_b) END AS user_a,
    CASE WHEN id_a IS NOT NULL AND id_b IS NOT NULL THEN greatest(id_a, id_b) END AS user_b
  FROM lk)
"""

READ_FRIEND_LISTS = GRAPH_RELATIONS + """
SELECT user_id, list_sort(flatten(list(friends))) AS friends FROM fl_valid GROUP BY user_id
"""

FRIEND_LINE_REJECTS = GRAPH_RELATIONS + """
SELECT source_file, byte_offset, line, reason FROM fl_parsed WHERE reason IS NOT NULL
"""

READ_PROFILES = GRAPH_RELATIONS + """
SELECT * FROM profiles
"""

PROFILE_LINE_REJECTS = GRAPH_RELATIONS + """
SELECT source_file, byte_offset, line, reason FROM pl_parsed WHERE reason IS NOT NULL
"""

PROFILE_CONFLICTS = GRAPH_RELATIONS + """
SELECT user_id, count(*) AS versions,
       arg_max(source_file, (source_file, byte_offset)) AS winner_file,
       arg_max(byte_offset, (source_file, byte_offset)) AS winner_offset,
       list_filter([
         CASE WHEN count(DISTINCT first_name) > 1 THEN 'first_name' END,
         CASE WHEN count(DISTINCT last_name) > 1 THEN 'last_name' END,
         CASE WHEN count(DISTINCT street) > 1 THEN 'street' END,
         CASE WHEN count(DISTINCT city) > 1 THEN 'city' END,
         CASE WHEN count(DISTINCT state) > 1 THEN 'state' END,
         CASE WHEN count(DISTINCT postal_code) > 1 THEN 'postal_code' END,
         CASE WHEN count(DISTINCT country) > 1 THEN 'country' END,
         CASE WHEN count(DISTINCT user_name) > 1 THEN 'user_name' END,
         CASE WHEN count(DISTINCT dob) > 1 THEN 'dob' END], lambda x: x IS NOT NULL) AS changed_fields
FROM pl_valid GROUP BY user_id HAVING count(*) > 1
"""

FRIEND_ARCS = GRAPH_RELATIONS + """
SELECT user_id, friend_id FROM arcs
"""

CANONICAL_PAIRS = GRAPH_RELATIONS + """
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       user_id AS listed_by
FROM arcs
"""

RECIPROCAL_FRIEND_PAIRS = GRAPH_RELATIONS + """
SELECT e.user_a, e.user_b, sa.n AS friends_a, sb.n AS friends_b
FROM edges e JOIN lsizes sa ON sa.user_id = e.user_a JOIN lsizes sb ON sb.user_id = e.user_b
"""

ONE_WAY_FRIENDSHIPS = GRAPH_RELATIONS + """
SELECT d.user_id, d.friend_id, d.friend_id IN (SELECT user_id FROM fl_users) AS friend_has_line
FROM darcs d
WHERE d.user_id <> d.friend_id
  AND NOT EXISTS (SELECT 1 FROM darcs r WHERE r.user_id = d.friend_id AND r.friend_id = d.user_id)
"""

MUTUAL_FRIENDS = GRAPH_RELATIONS + """
SELECT user_a, user_b, mutual_friends FROM mutual
"""

MUTUAL_FRIEND_COUNTS = GRAPH_RELATIONS + """
SELECT user_a, user_b, CAST(len(mutual_friends) AS BIGINT) AS mutual_count FROM mutual
"""

TOP_MUTUAL_PAIRS = GRAPH_RELATIONS + """
SELECT CAST(row_number() OVER (ORDER BY len(mutual_friends) DESC, user_a, user_b) AS INTEGER) AS rank,
       user_a, user_b, CAST(len(mutual_friends) AS BIGINT) AS mutual_count, mutual_friends
FROM mutual
ORDER BY rank LIMIT 10
"""

PAIRS_RANKED_BY_MUTUAL_COUNT = GRAPH_RELATIONS + """
SELECT row_number() OVER (ORDER BY len(mutual_friends) DESC, user_a, user_b) AS rank,
       user_a, user_b, CAST(len(mutual_friends) AS BIGINT) AS mutual_count
FROM mutual
"""

MUTUAL_COUNT_HISTOGRAM = GRAPH_RELATIONS + """
SELECT CAST(len(mutual_friends) AS BIGINT) AS mutual_count, count(*) AS pairs
FROM mutual GROUP BY 1
"""

FRIEND_PAIRS_WITHOUT_MUTUALS = GRAPH_RELATIONS + """
SELECT e.user_a, e.user_b FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM mutual m WHERE m.user_a = e.user_a AND m.user_b = e.user_b)
"""

JACCARD_FRIEND_SIMILARITY = GRAPH_RELATIONS + """
SELECT m.user_a, m.user_b,
       len(m.mutual_friends) / (sa.n + sb.n - len(m.mutual_friends)) AS jaccard
FROM mutual m JOIN lsizes sa ON sa.user_id = m.user_a JOIN lsizes sb ON sb.user_id = m.user_b
"""

BEST_FRIEND_PER_USER = GRAPH_RELATIONS + """
SELECT user_id, best_friend_id, mutual_count FROM (
  SELECT user_id, other AS best_friend_id, c AS mutual_count,
         row_number() OVER (PARTITION BY user_id ORDER BY c DESC, other) AS rn
  FROM (SELECT user_a AS user_id, user_b AS other, CAST(len(mutual_friends) AS BIGINT) AS c FROM mutual
        UNION ALL
        SELECT user_b, user_a, CAST(len(mutual_friends) AS BIGINT) FROM mutual))
WHERE rn = 1
"""

USER_AGES = GRAPH_RELATIONS + """
SELECT user_id, birth_year, age FROM ages
"""

AVERAGE_FRIEND_AGE = GRAPH_RELATIONS + """
SELECT user_id, friend_count, known_ages, age_sum, avg_friend_age FROM averages
"""

FRIEND_AGE_COVERAGE = GRAPH_RELATIONS + """
SELECT a.user_id, count(*) AS friend_count,
       count(*) FILTER (WHERE g.user_id IS NULL) AS without_profile,
       count(*) FILTER (WHERE g.user_id IS NOT NULL AND g.age IS NULL) AS unknown_date,
       count(g.age) AS known
FROM arcs a LEFT JOIN ages g ON g.user_id = a.friend_id
GROUP BY a.user_id
"""

FRIEND_AGE_RANKING = GRAPH_RELATIONS + """
SELECT rank, user_id, street, city, state, avg_friend_age FROM ranking
"""

FRIEND_AGE_RANKING_TAIL = GRAPH_RELATIONS + """
SELECT rank, user_id, street, city, state, avg_friend_age FROM ranking
ORDER BY rank DESC LIMIT 15
"""

STAGE_FRIEND_AGES = GRAPH_RELATIONS + """
SELECT v.user_id, p.street, p.city, p.state, p.dob, v.avg_friend_age
FROM averages v LEFT JOIN profiles p ON p.user_id = v.user_id
"""

FRIEND_AGE_RANKING_BY_STATE = GRAPH_RELATIONS + """
SELECT state, CAST(rank_in_state AS INTEGER) AS rank_in_state, user_id, avg_friend_age FROM (
  SELECT state, user_id, avg_friend_age,
         row_number() OVER (PARTITION BY state ORDER BY avg_friend_age DESC, user_id) AS rank_in_state
  FROM ranking WHERE state IS NOT NULL)
WHERE rank_in_state <= 3
"""

CITY_FRIEND_AGE_SUMMARY = GRAPH_RELATIONS + """
SELECT state, city, count(*) AS users, avg(avg_friend_age) AS mean_avg,
       min(avg_friend_age) AS min_avg, max(avg_friend_age) AS max_avg
FROM ranking WHERE city IS NOT NULL GROUP BY state, city
"""

READ_MUTUAL_FRIENDS_TEXT = MUTUAL_FRIENDS

WRITE_MUTUAL_FRIENDS_TEXT = GRAPH_RELATIONS + """
SELECT row_number() OVER (ORDER BY CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR)) AS line_no,
       CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) || chr(9)
         || array_to_string(mutual_friends, ',') AS line
FROM mutual
"""

WRITE_TOP_PAIRS_TEXT = GRAPH_RELATIONS + """
SELECT row_number() OVER (ORDER BY len(mutual_friends) DESC, user_a, user_b) AS line_no,
       CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) || chr(9)
         || CAST(len(mutual_friends) AS VARCHAR) || chr(9)
         || array_to_string(mutual_friends, ',') AS line
FROM mutual
ORDER BY line_no LIMIT 10
"""

WRITE_AGE_RANKING_TEXT = GRAPH_RELATIONS + """
SELECT rank AS line_no,
       CAST(user_id AS VARCHAR) || chr(9)
         || coalesce(street || ',' || city || ',' || state, 'null') || ','
         || CAST(CAST(avg_friend_age AS FLOAT) AS VARCHAR) AS line
FROM ranking
"""

# The pair ranked first by shared-friend count, and its shared friends that have a profile.
_TOP_PAIR_DETAILS = GRAPH_RELATIONS + """,
top_pair AS (
  SELECT user_a, user_b, mutual_friends FROM mutual
  ORDER BY len(mutual_friends) DESC, user_a, user_b LIMIT 1),
top_details AS (
  SELECT t.user_a, t.user_b,
         list_sort(list({'friend_id': p.user_id, 'first_name': p.first_name, 'city': p.city})) AS details
  FROM top_pair t, unnest(t.mutual_friends) AS u(friend_id)
  JOIN profiles p ON p.user_id = u.friend_id
  GROUP BY t.user_a, t.user_b)
"""

MUTUAL_FRIEND_DETAILS = _TOP_PAIR_DETAILS + """
SELECT user_a, user_b, details FROM top_details
"""

WRITE_FRIEND_DETAILS_TEXT = _TOP_PAIR_DETAILS + """
SELECT CAST(1 AS BIGINT) AS line_no,
       CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) || chr(9) || '['
         || array_to_string(list_transform(details, lambda d: d.first_name || ':' || d.city), ',')
         || ']' AS line
FROM top_details
"""

MUTUAL_FRIENDS_OF_USER = GRAPH_RELATIONS + """,
top_user AS (
  SELECT user_a AS u FROM mutual ORDER BY len(mutual_friends) DESC, user_a, user_b LIMIT 1)
SELECT CASE WHEN m.user_a = t.u THEN m.user_b ELSE m.user_a END AS friend_id,
       CAST(len(m.mutual_friends) AS BIGINT) AS mutual_count, m.mutual_friends
FROM mutual m JOIN top_user t ON m.user_a = t.u OR m.user_b = t.u
"""

PAIR_LOOKUP_ANSWERS = GRAPH_RELATIONS + """
SELECT l.lookup_id, l.user_a, l.user_b, m.mutual_friends
FROM lookups l LEFT JOIN mutual m ON m.user_a = l.user_a AND m.user_b = l.user_b
"""

MUTUAL_FRIEND_DETAILS_FOR_LOOKUPS = GRAPH_RELATIONS + """
SELECT l.lookup_id, l.user_a, l.user_b,
       list_sort(list({'friend_id': p.user_id, 'first_name': p.first_name, 'city': p.city})) AS details
FROM lookups l
JOIN mutual m ON m.user_a = l.user_a AND m.user_b = l.user_b,
unnest(m.mutual_friends) AS u(friend_id)
JOIN profiles p ON p.user_id = u.friend_id
WHERE l.valid
GROUP BY l.lookup_id, l.user_a, l.user_b
"""

COMMON_FRIENDS_ANY_PAIR = GRAPH_RELATIONS + """
SELECT l.lookup_id, l.user_a, l.user_b,
       EXISTS (SELECT 1 FROM darcs d WHERE d.user_id = l.user_a AND d.friend_id = l.user_b)
         AND EXISTS (SELECT 1 FROM darcs d WHERE d.user_id = l.user_b AND d.friend_id = l.user_a)
         AS are_friends,
       coalesce((SELECT list_sort(list(x.friend_id)) FROM darcs x JOIN darcs y
                   ON y.friend_id = x.friend_id AND y.user_id = l.user_b
                 WHERE x.user_id = l.user_a), []::BIGINT[]) AS common_friends
FROM lookups l
WHERE l.valid AND l.user_a <> l.user_b
"""

LOOKUPS_BY_ANALYST_DAY = GRAPH_RELATIONS + """
SELECT requested_by, CAST(requested_at AS DATE) AS day, count(*) AS lookups,
       count(*) FILTER (WHERE valid) AS valid_lookups,
       count(DISTINCT CASE WHEN valid THEN (user_a, user_b) END) AS distinct_pairs
FROM lookups GROUP BY requested_by, CAST(requested_at AS DATE)
"""

FRIEND_GRAPH_REPORTS = _TOP_PAIR_DETAILS + """
SELECT 'mutual_friends' AS output, count(*) AS rows FROM mutual
UNION ALL SELECT 'top_mutual_pairs', least(count(*), 10) FROM mutual
UNION ALL SELECT 'mutual_friend_details', count(*) FROM top_details
UNION ALL SELECT 'friend_age_ranking', count(*) FROM ranking
"""

USER_DEGREES = GRAPH_RELATIONS + """,
ids AS (SELECT user_id FROM fl_users UNION SELECT friend_id FROM darcs)
SELECT i.user_id, i.user_id IN (SELECT user_id FROM fl_users) AS has_line,
  (SELECT count(*) FROM darcs d WHERE d.user_id = i.user_id AND d.friend_id <> i.user_id) AS listed,
  (SELECT count(*) FROM darcs d WHERE d.friend_id = i.user_id AND d.user_id <> i.user_id) AS listed_by,
  coalesce((SELECT degree FROM rdeg r WHERE r.user_id = i.user_id), 0) AS reciprocal
FROM ids i
"""

DEGREE_DISTRIBUTION = GRAPH_RELATIONS + """
SELECT coalesce(r.degree, 0) AS degree, count(*) AS users
FROM fl_users u LEFT JOIN rdeg r ON r.user_id = u.user_id GROUP BY 1
"""

TOP_USERS_BY_FRIEND_COUNT = GRAPH_RELATIONS + """
SELECT CAST(row_number() OVER (ORDER BY reciprocal DESC, user_id) AS INTEGER) AS rank,
       user_id, reciprocal, listed
FROM (SELECT u.user_id, coalesce(r.degree, 0) AS reciprocal,
             (SELECT count(*) FROM darcs d WHERE d.user_id = u.user_id AND d.friend_id <> u.user_id) AS listed
      FROM fl_users u LEFT JOIN rdeg r ON r.user_id = u.user_id)
ORDER BY rank LIMIT 10
"""

DANGLING_FRIEND_IDS = GRAPH_RELATIONS + """
SELECT friend_id AS user_id, count(DISTINCT user_id) AS listed_by,
       friend_id IN (SELECT user_id FROM profiles) AS has_profile
FROM darcs WHERE friend_id NOT IN (SELECT user_id FROM fl_users)
GROUP BY friend_id
"""

# Triangles as triples a < b < c joined pairwise by edges.
_TRIANGLES = GRAPH_RELATIONS + """,
tri AS (
  SELECT e1.user_a AS a, e1.user_b AS b, e2.user_b AS c
  FROM edges e1 JOIN edges e2 ON e2.user_a = e1.user_b
  JOIN edges e3 ON e3.user_a = e1.user_a AND e3.user_b = e2.user_b),
tri_user AS (
  SELECT user_id, count(*) AS triangles FROM (
    SELECT a AS user_id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
  GROUP BY user_id)
"""

TRIANGLE_COUNT = _TRIANGLES + """
SELECT count(*) AS triangles FROM tri
"""

TRIANGLES_PER_USER = _TRIANGLES + """
SELECT user_id, triangles FROM tri_user
"""

CLUSTERING_COEFFICIENTS = _TRIANGLES + """
SELECT r.user_id, r.degree, coalesce(t.triangles, 0) AS triangles,
       2.0 * coalesce(t.triangles, 0) / (r.degree * (r.degree - 1)) AS coefficient
FROM rdeg r LEFT JOIN tri_user t ON t.user_id = r.user_id
WHERE r.degree >= 2
"""

GRAPH_SUMMARY = _TRIANGLES + """
SELECT (SELECT count(*) FROM fl_users) AS users,
       (SELECT count(DISTINCT friend_id) FROM darcs) AS listed_ids,
       (SELECT count(*) FROM darcs WHERE user_id <> friend_id) AS arcs,
       (SELECT count(*) FROM edges) AS reciprocal_pairs,
       (SELECT count(*) FROM darcs d WHERE d.user_id <> d.friend_id AND NOT EXISTS (
          SELECT 1 FROM darcs r WHERE r.user_id = d.friend_id AND r.friend_id = d.user_id)) AS one_way_arcs,
       (SELECT count(DISTINCT user_id) FROM darcs WHERE user_id = friend_id) AS self_listed,
       (SELECT count(*) FROM tri) AS triangles,
       CASE WHEN (SELECT sum(degree * (degree - 1) / 2) FROM rdeg) > 0
            THEN 3.0 * (SELECT count(*) FROM tri) / (SELECT sum(degree * (degree - 1) / 2) FROM rdeg)
       END AS transitivity
"""

CITY_FRIENDSHIP_MATRIX = GRAPH_RELATIONS + """
SELECT least(pa.city, pb.city) AS city_1, greatest(pa.city, pb.city) AS city_2, count(*) AS friendships
FROM edges e JOIN profiles pa ON pa.user_id = e.user_a JOIN profiles pb ON pb.user_id = e.user_b
GROUP BY 1, 2
"""

FRIEND_AGE_GAP_HISTOGRAM = GRAPH_RELATIONS + """
SELECT CAST(abs(ga.age - gb.age) AS INTEGER) AS gap, count(*) AS pairs
FROM edges e JOIN ages ga ON ga.user_id = e.user_a JOIN ages gb ON gb.user_id = e.user_b
WHERE ga.age IS NOT NULL AND gb.age IS NOT NULL
GROUP BY 1
"""

INFER_MISSING_CITY = GRAPH_RELATIONS + """,
votes AS (
  SELECT n.user_id, p.city, count(*) AS supporters
  FROM nbrs n JOIN profiles p ON p.user_id = n.neighbor_id
  WHERE n.user_id NOT IN (SELECT user_id FROM profiles)
  GROUP BY n.user_id, p.city)
SELECT user_id, city, supporters, candidates FROM (
  SELECT user_id, city, supporters, sum(supporters) OVER (PARTITION BY user_id) AS candidates,
         row_number() OVER (PARTITION BY user_id ORDER BY supporters DESC, city) AS rn
  FROM votes)
WHERE rn = 1
"""

FRIEND_RECOMMENDATIONS = GRAPH_RELATIONS + """,
conn AS (SELECT user_id FROM rdeg WHERE degree <= 5000),
cnt AS (
  SELECT x.user_id, y.neighbor_id AS candidate_id, count(*) AS common_friends
  FROM nbrs x JOIN conn c ON c.user_id = x.neighbor_id
  JOIN nbrs y ON y.user_id = x.neighbor_id
  WHERE y.neighbor_id <> x.user_id
  GROUP BY 1, 2),
cand AS (
  SELECT * FROM cnt
  WHERE NOT EXISTS (SELECT 1 FROM darcs d WHERE d.user_id = cnt.user_id AND d.friend_id = cnt.candidate_id)
    AND NOT EXISTS (SELECT 1 FROM nbrs n WHERE n.user_id = cnt.user_id AND n.neighbor_id = cnt.candidate_id))
SELECT user_id, candidate_id, common_friends, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, candidate_id) AS rank
  FROM cand)
WHERE rank <= 10
"""

FRIEND_LINES_STREAM_INGEST = READ_FRIEND_LISTS
MUTUAL_FRIENDS_INCREMENTAL = MUTUAL_FRIENDS
PROFILE_UPSERTS_STREAM = READ_PROFILES
PAIR_LOOKUP_STREAM_ANSWERS = PAIR_LOOKUP_ANSWERS

LOOKUPS_PER_HOUR = GRAPH_RELATIONS + """
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start,
       count(*) FILTER (WHERE received_at < time_bucket(INTERVAL 1 HOUR, requested_at) + INTERVAL 2 HOUR)
         AS on_time,
       count(*) FILTER (WHERE received_at >= time_bucket(INTERVAL 1 HOUR, requested_at) + INTERVAL 2 HOUR)
         AS late
FROM lookups GROUP BY 1
"""

MOST_LOOKED_UP_USERS = GRAPH_RELATIONS + """,
named AS (
  SELECT id_a AS user_id FROM lookups WHERE id_a IS NOT NULL
  UNION ALL SELECT id_b FROM lookups WHERE id_b IS NOT NULL AND id_b IS DISTINCT FROM id_a)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank,
       user_id, count(*) AS lookups
FROM named GROUP BY user_id ORDER BY rank LIMIT 10
"""

ANALYST_SESSIONS = GRAPH_RELATIONS + """,
ordered AS (
  SELECT requested_by, requested_at,
         CASE WHEN lag(requested_at) OVER (PARTITION BY requested_by ORDER BY requested_at) IS NULL
                OR requested_at - lag(requested_at) OVER (PARTITION BY requested_by ORDER BY requested_at)
                   >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM lookups WHERE requested_by IS NOT NULL),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY requested_by ORDER BY requested_at
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered)
SELECT requested_by, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*) AS lookups
FROM numbered GROUP BY requested_by, session_no
"""

INGEST_AUDIT = GRAPH_RELATIONS + """,
files AS (
  SELECT 'friend_list_lines' AS table_name, source_file, max(landed_at) AS landed_at, count(*) AS rows,
         count(DISTINCT byte_offset) AS physical_lines
  FROM friend_list_lines GROUP BY source_file
  UNION ALL
  SELECT 'profile_lines', source_file, max(landed_at), count(*), count(DISTINCT byte_offset)
  FROM profile_lines GROUP BY source_file),
rej AS (
  SELECT 'friend_list_lines' AS table_name, source_file, count(*) AS n
  FROM fl_parsed WHERE reason IS NOT NULL GROUP BY source_file
  UNION ALL
  SELECT 'profile_lines', source_file, count(*) FROM pl_parsed WHERE reason IS NOT NULL GROUP BY source_file)
SELECT f.table_name, f.source_file,
       CAST(regexp_extract(f.source_file, 'export=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS export_date,
       f.landed_at, f.rows, f.physical_lines, coalesce(r.n, 0) AS rejected_lines,
       f.landed_at >= CAST(CAST(regexp_extract(f.source_file, 'export=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)
                           + INTERVAL 2 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS late
FROM files f LEFT JOIN rej r ON r.table_name = f.table_name AND r.source_file = f.source_file
"""

CONNECTED_COMPONENTS = GRAPH_RELATIONS + """,
cc AS MATERIALIZED (
  WITH RECURSIVE lab(user_id, label) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM fl_users
    UNION
    (SELECT n.user_id, min(c.label) AS label
     FROM lab c JOIN nbrs n ON n.neighbor_id = c.user_id
     JOIN recurring.lab r ON r.user_id = n.user_id
     GROUP BY n.user_id, r.label
     HAVING min(c.label) < r.label))
  SELECT user_id, label FROM lab)
SELECT user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS size FROM cc
"""

HOPS_FROM_USER = GRAPH_RELATIONS + """,
src AS (
  SELECT user_a AS s FROM mutual ORDER BY len(mutual_friends) DESC, user_a, user_b LIMIT 1),
hops AS MATERIALIZED (
  WITH RECURSIVE bfs(user_id, hops) USING KEY (user_id) AS (
    SELECT u.user_id, 0 FROM fl_users u JOIN src ON u.user_id = src.s
    UNION
    (SELECT n.neighbor_id, min(b.hops) + 1
     FROM bfs b JOIN nbrs n ON n.user_id = b.user_id
     WHERE n.neighbor_id NOT IN (SELECT user_id FROM recurring.bfs)
     GROUP BY n.neighbor_id))
  SELECT user_id, hops FROM bfs)
SELECT user_id, CAST(hops AS INTEGER) AS hops FROM hops
"""


def _label_rounds(rounds: int) -> str:
    """Chained CTEs for synchronous label propagation, one CTE per round."""
    parts = ["lp0 AS (SELECT user_id, user_id AS label FROM fl_users)"]
    for i in range(1, rounds + 1):
        parts.append(f"""lp{i} AS (
  SELECT u.user_id, coalesce(b.label, u.label) AS label
  FROM lp{i - 1} u LEFT JOIN (
    SELECT user_id, label FROM (
      SELECT n.user_id, l.label, row_number() OVER (PARTITION BY n.user_id
                                                 ORDER BY count(*) DESC, l.label) AS rn
      FROM nbrs n JOIN lp{i - 1} l ON l.user_id = n.neighbor_id
      GROUP BY n.user_id, l.label)
    WHERE rn = 1) b ON b.user_id = u.user_id)""")
    return ",\n".join(parts)


LABEL_PROPAGATION_COMMUNITIES = GRAPH_RELATIONS + ",\n" + _label_rounds(5) + """
SELECT user_id, label AS community FROM lp5
"""

COMPACT_FRIEND_GRAPH = GRAPH_RELATIONS + """,
ids AS (SELECT user_id FROM fl_users UNION SELECT friend_id FROM darcs),
nodes AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS node FROM ids),
lists AS (
  SELECT d.user_id, list_sort(list(n.node)) AS friends
  FROM darcs d JOIN nodes n ON n.user_id = d.friend_id GROUP BY d.user_id)
SELECT n.user_id, n.node,
       CASE WHEN u.user_id IS NOT NULL THEN coalesce(l.friends, CAST([] AS BIGINT[])) END AS friends
FROM nodes n LEFT JOIN fl_users u ON u.user_id = n.user_id LEFT JOIN lists l ON l.user_id = n.user_id
"""

PAIR_LOOKUP_LATENCY = """
WITH delays AS (
  SELECT DISTINCT ON (lookup_id) requested_by, epoch_us(received_at) - epoch_us(requested_at) AS micros
  FROM pair_lookups),
placed AS (
  SELECT *, count(*) OVER (PARTITION BY requested_by) AS n,
         count(*) OVER (PARTITION BY requested_by ORDER BY micros) AS upto
  FROM delays)
SELECT requested_by, count(*) AS lookups, min(micros) / 1e6 AS min_seconds,
       min(micros) FILTER (100 * upto >= 50 * n) / 1e6 AS p50_seconds,
       min(micros) FILTER (100 * upto >= 95 * n) / 1e6 AS p95_seconds,
       min(micros) FILTER (100 * upto >= 99 * n) / 1e6 AS p99_seconds,
       max(micros) / 1e6 AS max_seconds,
       count(*) FILTER (micros > 3600000000) AS late_lookups,
       count(*) FILTER (micros > 3600000000) / count(*) AS late_share
FROM placed GROUP BY requested_by
"""

# Relations of successive exports: valid lines, exports per user, and entries per export.
EXPORT_RELATIONS = r"""
WITH
ex_tok AS (
  SELECT source_file, landed_at, export_date, line, string_split(line, chr(9)) AS fields,
         trim(string_split(line, chr(9))[1], ' ' || chr(13)) AS first,
         list_filter(list_transform(string_split(coalesce(string_split(line, chr(9))[2], ''), ','),
                                    lambda t: trim(t, ' ' || chr(13))),
                     lambda t: t <> '') AS entries
  FROM (SELECT DISTINCT ON (source_file, byte_offset) * FROM friend_list_exports)),
ex_valid AS (
  SELECT source_file, landed_at, export_date, CAST(first AS BIGINT) AS user_id,
         list_transform(entries, lambda t: CAST(t AS BIGINT)) AS friends
  FROM ex_tok
  WHERE len(fields) <= 2 AND regexp_full_match(first, '[0-9]+') AND TRY_CAST(first AS BIGINT) IS NOT NULL
    AND len(list_filter(entries, lambda t: NOT (regexp_full_match(t, '[0-9]+')
                                              AND TRY_CAST(t AS BIGINT) IS NOT NULL))) = 0),
exports AS (SELECT DISTINCT user_id, export_date FROM ex_valid),
entries AS (SELECT DISTINCT user_id, export_date, unnest(friends) AS friend_id FROM ex_valid)
"""

FRIEND_LIST_CHANGES = EXPORT_RELATIONS + """,
steps AS (
  SELECT user_id, export_date, lag(export_date) OVER (PARTITION BY user_id ORDER BY export_date) AS previous_export
  FROM exports),
new_entries AS (
  SELECT s.user_id, s.export_date, s.previous_export, e.friend_id
  FROM steps s JOIN entries e ON e.user_id = s.user_id AND e.export_date = s.export_date
  WHERE s.previous_export IS NOT NULL),
old_entries AS (
  SELECT s.user_id, s.export_date, s.previous_export, e.friend_id
  FROM steps s JOIN entries e ON e.user_id = s.user_id AND e.export_date = s.previous_export)
SELECT user_id, export_date, previous_export, friend_id, 'added' AS change
FROM (FROM new_entries EXCEPT FROM old_entries)
UNION ALL
SELECT user_id, export_date, previous_export, friend_id, 'removed'
FROM (FROM old_entries EXCEPT FROM new_entries)
"""

# Friendships are looked at on every date of the table, then joined into periods.
FRIENDSHIP_HISTORY = EXPORT_RELATIONS + """,
dates AS (
  SELECT export_date AS day, row_number() OVER (ORDER BY export_date) AS i,
         lead(export_date) OVER (ORDER BY export_date) AS next_day
  FROM (SELECT DISTINCT export_date FROM exports)),
standing AS (
  SELECT d.i, d.day, x.user_id, max(x.export_date) AS export_date
  FROM dates d JOIN exports x ON x.export_date <= d.day GROUP BY ALL),
named AS (SELECT s.i, s.user_id, e.friend_id FROM standing s JOIN entries e USING (user_id, export_date)),
friends AS (
  SELECT a.user_id AS user_a, a.friend_id AS user_b, a.i,
         a.i - row_number() OVER (PARTITION BY a.user_id, a.friend_id ORDER BY a.i) AS period
  FROM named a JOIN named b ON b.i = a.i AND b.user_id = a.friend_id AND b.friend_id = a.user_id
  WHERE a.user_id < a.friend_id),
periods AS (SELECT user_a, user_b, min(i) AS first, max(i) AS last FROM friends GROUP BY user_a, user_b, period)
SELECT user_a, user_b, f.day AS friends_from, l.next_day AS friends_until
FROM periods JOIN dates f ON f.i = first JOIN dates l ON l.i = last
"""

FRIENDSHIP_CLOSURE_RATES = "WITH history AS (" + FRIENDSHIP_HISTORY + """),
days AS (
  SELECT export_date AS day, lead(export_date) OVER (ORDER BY export_date) AS next_day
  FROM (SELECT DISTINCT export_date FROM friend_list_exports)),
known AS (
  SELECT day, user_a, user_b FROM days JOIN history ON friends_from <= day AND (friends_until IS NULL OR friends_until > day)),
sides AS (SELECT day, user_a AS via, user_b AS other FROM known UNION ALL SELECT day, user_b, user_a FROM known),
few AS (SELECT day, via, other FROM sides QUALIFY count(*) OVER (PARTITION BY day, via) <= 5000),
pairs AS (
  SELECT day, a.other AS user_a, b.other AS user_b, count(*) AS shared_friends
  FROM few a JOIN few b USING (day, via) WHERE a.other < b.other GROUP BY ALL)
SELECT shared_friends, count(*) AS pairs, count(k.day) AS became_friends, count(k.day) / count(*) AS closure_rate
FROM (FROM pairs ANTI JOIN known USING (day, user_a, user_b)) p JOIN days d USING (day)
LEFT JOIN known k ON k.day = d.next_day AND k.user_a = p.user_a AND k.user_b = p.user_b
WHERE d.next_day IS NOT NULL GROUP BY shared_friends
"""

MUTUAL_FRIENDS_FROM_EXPORTS = EXPORT_RELATIONS + """,
named AS (
  SELECT e.user_id, e.friend_id FROM entries e
  JOIN (SELECT user_id, max(export_date) AS export_date FROM exports GROUP BY user_id) USING (user_id, export_date))
SELECT a.user_id AS user_a, a.friend_id AS user_b, list_sort(list(x.friend_id)) AS mutual_friends
FROM named a JOIN named b ON b.user_id = a.friend_id AND b.friend_id = a.user_id
JOIN named x ON x.user_id = a.user_id JOIN named y ON y.user_id = a.friend_id AND y.friend_id = x.friend_id
WHERE a.user_id < a.friend_id GROUP BY a.user_id, a.friend_id
"""

# The lists of every user right before and right after each late file, and all pairs of friends at these moments.
LATE_FILE_IMPACT = EXPORT_RELATIONS + """,
files AS (
  SELECT *, row_number() OVER (ORDER BY landed_at, source_file, export_date) AS n
  FROM (SELECT DISTINCT source_file, export_date, landed_at FROM friend_list_exports)),
late AS (SELECT * FROM files WHERE landed_at >= export_date + INTERVAL 2 DAY),
moments AS (SELECT n, n - 1 AS moment FROM late UNION ALL SELECT n, n FROM late),
arrived AS (
  SELECT v.user_id, v.export_date, v.friends, f.n FROM ex_valid v JOIN files f USING (source_file, export_date, landed_at)),
newest AS (
  SELECT m.n, m.moment, a.user_id, max(a.export_date) AS export_date
  FROM (SELECT DISTINCT n, moment FROM moments) m JOIN arrived a ON a.n <= m.moment GROUP BY ALL),
named AS (
  SELECT DISTINCT s.n, s.moment, s.user_id, unnest(a.friends) AS friend_id
  FROM newest s JOIN arrived a ON a.user_id = s.user_id AND a.export_date = s.export_date AND a.n <= s.moment),
counts AS (
  SELECT a.n, a.moment, a.user_id AS user_a, a.friend_id AS user_b, count(*) AS shared
  FROM named a JOIN named b ON b.n = a.n AND b.moment = a.moment AND b.user_id = a.friend_id AND b.friend_id = a.user_id
  JOIN named x ON x.n = a.n AND x.moment = a.moment AND x.user_id = a.user_id
  JOIN named y ON y.n = a.n AND y.moment = a.moment AND y.user_id = a.friend_id AND y.friend_id = x.friend_id
  WHERE a.user_id < a.friend_id GROUP BY ALL),
changes AS (
  SELECT n, user_a, user_b, sum(CASE WHEN moment = n THEN shared ELSE -shared END) AS change FROM counts GROUP BY ALL)
SELECT source_file, export_date, landed_at, count(*) FILTER (change > 0) AS pairs_raised,
       count(*) FILTER (change < 0) AS pairs_lowered, CAST(coalesce(sum(change), 0) AS BIGINT) AS net_change
FROM late LEFT JOIN changes USING (n) GROUP BY source_file, export_date, landed_at
"""

LOOKUP_ANSWERS_AT_REQUEST_TIME = EXPORT_RELATIONS + """,
typed AS (
  SELECT DISTINCT ON (lookup_id) lookup_id, CAST(requested_at AS DATE) AS day, trim(person_a, ' ') AS a, trim(person_b, ' ') AS b
  FROM pair_lookups),
asked AS (
  SELECT lookup_id, day, least(CAST(a AS BIGINT), CAST(b AS BIGINT)) AS user_a, greatest(CAST(a AS BIGINT), CAST(b AS BIGINT)) AS user_b
  FROM typed WHERE regexp_full_match(a, '[0-9]+') AND regexp_full_match(b, '[0-9]+')
    AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL),
dated AS (
  SELECT q.*, (SELECT max(export_date) FROM exports x WHERE x.user_id = q.user_a AND x.export_date <= q.day) AS export_a,
         (SELECT max(export_date) FROM exports x WHERE x.user_id = q.user_b AND x.export_date <= q.day) AS export_b
  FROM asked q),
answers AS (
  SELECT q.lookup_id, list_sort(list(x.friend_id)) AS mutual_friends
  FROM dated q
  JOIN entries a ON a.user_id = q.user_a AND a.export_date = q.export_a AND a.friend_id = q.user_b
  JOIN entries b ON b.user_id = q.user_b AND b.export_date = q.export_b AND b.friend_id = q.user_a
  JOIN entries x ON x.user_id = q.user_a AND x.export_date = q.export_a
  JOIN entries y ON y.user_id = q.user_b AND y.export_date = q.export_b AND y.friend_id = x.friend_id
  WHERE q.user_a < q.user_b GROUP BY q.lookup_id)
SELECT t.lookup_id, d.user_a, d.user_b, d.export_a, d.export_b, s.mutual_friends
FROM typed t LEFT JOIN dated d USING (lookup_id) LEFT JOIN answers s USING (lookup_id)
"""

LOOKUP_SURGES = """
WITH lookups AS (SELECT DISTINCT ON (lookup_id) requested_by, requested_at FROM pair_lookups WHERE requested_by IS NOT NULL),
moments AS (
  SELECT DISTINCT requested_by, requested_at + to_hours(h) AS t FROM lookups, (VALUES (0), (24), (192)) AS v(h)),
numbers AS (
  SELECT m.requested_by, t, count(*) FILTER (requested_at > t - INTERVAL 24 HOUR) AS recent,
         count(*) FILTER (requested_at <= t - INTERVAL 24 HOUR) AS earlier
  FROM moments m LEFT JOIN lookups l
    ON l.requested_by = m.requested_by AND requested_at <= t AND requested_at > t - INTERVAL 192 HOUR
  GROUP BY ALL),
judged AS (SELECT *, recent >= 5 AND recent * 7 > earlier * 2 AS surging FROM numbers),
edges AS (
  SELECT *, surging AND NOT coalesce(lag(surging) OVER w, false) AS begins, lead(t) OVER w AS next_t
  FROM judged WINDOW w AS (PARTITION BY requested_by ORDER BY t)),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY requested_by ORDER BY t) AS surge FROM edges)
SELECT requested_by, min(t) AS surge_start, max(next_t) AS surge_end, max(recent) AS peak
FROM numbered WHERE surging GROUP BY requested_by, surge
"""
