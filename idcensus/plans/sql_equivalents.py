r"""Plain SQL that states what each job returns, for checking the Spark plans.

Each constant is DuckDB SQL over the input tables registered as views under
their names (``cert_info``, ``device_uid``, ``known_labels``,
``run_requests``). They are written the obvious way — window functions,
``NOT EXISTS``, row-by-row decoding — and serve as an independent statement
of the rules the Spark jobs implement.

Rules as SQL text:

* digit rule: the JVM reading of ``^[0-9].*$`` — an ASCII digit, then no
  line terminator (\n, \r, U+0085, U+2028, U+2029) except one final one;
* trimming removes U+0000..U+0020 from both ends;
* an integer is a signed ASCII integer (``[+-]?[0-9]+``) that fits 32 bits.
"""

from __future__ import annotations

DIGIT_RULE = (
    r"regexp_full_match(first_id_number, "
    r"'[0-9][^\n\r\x{85}\x{2028}\x{2029}]*(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')"
)


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _int(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({expr} AS INTEGER) END)")


def _decoded(where: str, year: str, dedup: bool = True, day: str = "stat_date") -> str:
    """CTEs ending in ``decoded``: one row per survivor (or record), decoded. ``day`` becomes its ``stat_date``."""
    if dedup:
        pick = """
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY stat_date, first_id_number, second_id_number
                            ORDER BY user_id ASC NULLS LAST, imei ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY stat_date, first_id_number, second_id_number) AS raw_rows
  FROM filtered
),
picked AS (SELECT * FROM ranked WHERE rn = 1),"""
    else:
        pick = """
picked AS (SELECT *, 1 AS raw_rows FROM filtered),"""
    return f"""
filtered AS (
  SELECT {day} AS stat_date, imei, user_id, first_id_number, second_id_number
  FROM cert_info
  WHERE {DIGIT_RULE}{(' AND ' + where) if where else ''}
),{pick}
trimmed AS (
  SELECT stat_date, raw_rows,
         imei AS raw_imei, user_id AS raw_user_id,
         first_id_number AS raw_first_id_number, second_id_number AS raw_second_id_number,
         {_trim('imei')} AS imei_t,
         {_trim('first_id_number')} AS first_t,
         {_trim('second_id_number')} AS second_t,
         {year} AS age_year
  FROM picked
),
parsed AS (
  SELECT *, {_int('second_t')} AS second_v,
         CASE WHEN length(first_t) >= 14 THEN substring(first_t, 7, 8) END AS bday
  FROM trimmed
),
reasoned AS (
  SELECT *, {_int('substring(bday, 1, 4)')} AS byear
  FROM parsed
),
decoded AS (
  SELECT stat_date, raw_rows, raw_imei, raw_user_id, raw_first_id_number, raw_second_id_number,
         CASE WHEN reason IS NULL THEN imei_t END AS imei,
         CASE WHEN reason IS NULL THEN CAST(raw_user_id AS BIGINT) END AS uid,
         CASE WHEN reason IS NULL THEN first_t END AS first_id_number,
         CASE WHEN reason IS NULL THEN CAST(second_v AS VARCHAR) END AS second_id_number,
         CASE WHEN reason IS NULL THEN bday END AS birthday,
         CASE WHEN reason IS NULL THEN CAST(age_year - byear AS INTEGER) END AS age,
         CASE WHEN reason IS NULL THEN
              CASE WHEN second_v % 2 = 0 THEN 'female' ELSE 'male' END END AS gender,
         reason AS reject_reason
  FROM (
    SELECT *,
           CASE WHEN raw_imei IS NULL THEN 'null_imei'
                WHEN raw_user_id IS NULL THEN 'bad_uid'
                WHEN second_v IS NULL THEN 'bad_second_id'
                WHEN coalesce(length(first_t), 0) < 14 THEN 'short_id'
                WHEN byear IS NULL THEN 'bad_birth_year' END AS reason
    FROM reasoned
  ) r
)"""


_DAY = "stat_date = '20171220'"
_DAY_YEAR = _int("substring(stat_date, 1, 4)")
_DEMO_COLS = "imei, uid, first_id_number, second_id_number, birthday, age, gender"
_VALID = "reject_reason IS NULL AND age BETWEEN 7 AND 76"

DAILY_DEMOGRAPHICS_SQL = f"""
WITH {_decoded(_DAY, '2017')}
SELECT {_DEMO_COLS} FROM decoded WHERE {_VALID}
"""

DAILY_QUARANTINE_SQL = f"""
WITH {_decoded(_DAY, '2017')}
SELECT raw_imei AS imei, raw_user_id AS user_id, raw_first_id_number AS first_id_number,
       raw_second_id_number AS second_id_number, reject_reason
FROM decoded WHERE reject_reason IS NOT NULL
"""

_DEMO_CTE = f"""{_decoded(_DAY, '2017')},
demo AS (SELECT {_DEMO_COLS} FROM decoded WHERE {_VALID})"""

_NEW_LABELS_CTE = f"""{_DEMO_CTE},
fresh AS (
  SELECT d.imei, CASE WHEN d.gender = 'male' THEN 'male' ELSE 'female' END AS sex
  FROM demo d
  WHERE NOT EXISTS (SELECT 1 FROM known_labels k WHERE k.imei = d.imei)
)"""

NEW_LABELS_SQL = f"""
WITH {_NEW_LABELS_CTE}
SELECT imei, sex FROM fresh
"""

DEDUP_IDENTITIES_SQL = f"""
WITH ranked AS (
  SELECT imei, user_id, first_id_number, second_id_number,
         row_number() OVER (PARTITION BY first_id_number, second_id_number
                            ORDER BY user_id ASC NULLS LAST, imei ASC NULLS LAST) AS rn
  FROM cert_info
  WHERE {_DAY} AND {DIGIT_RULE}
)
SELECT imei, user_id, first_id_number, second_id_number FROM ranked WHERE rn = 1
"""

FILTER_DIGIT_PREFIX_SQL = f"""
SELECT imei, user_id, first_id_number, second_id_number, stat_date, update_time
FROM cert_info WHERE {DIGIT_RULE}
"""

DECODE_IDENTITIES_SQL = f"""
WITH {_decoded('', '2017', dedup=False)}
SELECT stat_date, {_DEMO_COLS}, reject_reason FROM decoded
"""

FILTER_AGE_BAND_SQL = f"""
WITH {_decoded('', '2017', dedup=False)}
SELECT stat_date, {_DEMO_COLS} FROM decoded WHERE {_VALID}
"""

SCAN_CERT_SNAPSHOT_SQL = f"""
SELECT imei, user_id, first_id_number, second_id_number FROM cert_info WHERE {_DAY}
"""

SCAN_CERT_HISTORY_SQL = """
SELECT user_id, first_id_number, second_id_number FROM cert_info
"""

SCAN_DEVICE_SNAPSHOT_SQL = f"""
SELECT imei, uid FROM device_uid WHERE {_DAY}
"""

SCAN_KNOWN_LABELS_SQL = """
SELECT CAST(imei AS VARCHAR) AS imei, CAST(sex AS INTEGER) AS sex FROM known_labels
"""

SEX_CODE_ROUNDTRIP_SQL = """
SELECT imei, sex AS code, CASE WHEN sex = 1 THEN 'male' ELSE 'female' END AS sex_text
FROM known_labels
"""

GENDER_RATIO_SQL = f"""
WITH {_DEMO_CTE},
c AS (
  SELECT count(*) FILTER (WHERE gender = 'male') AS male_count,
         count(*) FILTER (WHERE gender = 'female') AS female_count
  FROM demo
)
SELECT male_count, female_count, male_count + female_count AS total_count,
       CASE WHEN female_count > 0 THEN male_count::DOUBLE / female_count END AS ratio
FROM c
"""

LABEL_COVERAGE_SQL = f"""
WITH {_NEW_LABELS_CTE}
SELECT (SELECT count(*) FROM demo) AS valid_count, (SELECT count(*) FROM fresh) AS new_label_count
"""

AGE_GENDER_DISTRIBUTION_SQL = f"""
WITH {_DEMO_CTE}
SELECT age, gender, count(*) AS row_count FROM demo GROUP BY age, gender
"""

SHARED_DEVICES_SQL = f"""
WITH {_DEMO_CTE}
SELECT imei,
       count(DISTINCT (first_id_number, second_id_number)) AS identity_count,
       count(DISTINCT uid) AS account_count,
       count(*) FILTER (WHERE gender = 'male') AS male_count,
       count(*) FILTER (WHERE gender = 'female') AS female_count
FROM demo GROUP BY imei
HAVING count(DISTINCT (first_id_number, second_id_number)) >= 2
"""

LABEL_AGREEMENT_SQL = f"""
WITH {_DEMO_CTE}
SELECT d.gender, k.sex AS known_sex, count(*) AS pair_count, count(DISTINCT d.imei) AS device_count
FROM demo d JOIN known_labels k ON k.imei = d.imei
GROUP BY d.gender, k.sex
"""

NEW_LABEL_CONFLICTS_SQL = f"""
WITH {_NEW_LABELS_CTE}
SELECT imei, count(*) FILTER (WHERE sex = 'male') AS male_rows,
       count(*) FILTER (WHERE sex = 'female') AS female_rows
FROM fresh GROUP BY imei
HAVING count(*) FILTER (WHERE sex = 'male') > 0 AND count(*) FILTER (WHERE sex = 'female') > 0
"""

LINKED_DEVICE_PROFILES_SQL = f"""
WITH {_DEMO_CTE}
SELECT p.imei, u.uid AS linked_uid, p.profile_rows, p.male_count, p.female_count,
       p.min_age, p.max_age
FROM device_uid u
JOIN (SELECT imei, count(*) AS profile_rows,
             count(*) FILTER (WHERE gender = 'male') AS male_count,
             count(*) FILTER (WHERE gender = 'female') AS female_count,
             min(age) AS min_age, max(age) AS max_age
      FROM demo GROUP BY imei) p
  ON {_trim('u.imei')} = p.imei
WHERE u.{_DAY}
"""

DEVICE_DEMOGRAPHICS_SQL = f"""
WITH ranked AS (
  SELECT user_id, first_id_number, second_id_number,
         row_number() OVER (PARTITION BY first_id_number, second_id_number
                            ORDER BY user_id ASC NULLS LAST) AS rn
  FROM cert_info WHERE {DIGIT_RULE}
),
joined AS (
  SELECT u.imei, u.uid, r.first_id_number, r.second_id_number
  FROM ranked r JOIN device_uid u ON r.user_id = u.uid
  WHERE r.rn = 1 AND u.{_DAY}
),
parsed AS (
  SELECT imei, uid, {_trim('imei')} AS imei_t, {_trim('first_id_number')} AS first_t,
         {_int(_trim('second_id_number'))} AS second_v
  FROM joined
),
dated AS (
  SELECT *, CASE WHEN length(first_t) >= 14 THEN substring(first_t, 7, 8) END AS bday
  FROM parsed
)
SELECT imei_t AS imei, CAST(uid AS BIGINT) AS uid, first_t AS first_id_number,
       CAST(second_v AS VARCHAR) AS second_id_number, bday AS birthday,
       CAST(2017 - {_int('substring(bday, 1, 4)')} AS INTEGER) AS age,
       CASE WHEN second_v % 2 = 0 THEN 'female' ELSE 'male' END AS gender
FROM dated
WHERE imei IS NOT NULL AND uid IS NOT NULL AND second_v IS NOT NULL
  AND coalesce(length(first_t), 0) >= 14 AND {_int('substring(bday, 1, 4)')} IS NOT NULL
"""

_ALL_DAYS_FUNNEL_CTE = f"""{_decoded('', _DAY_YEAR)},
funnel AS (
  SELECT stat_date,
         CAST(sum(raw_rows) AS BIGINT) AS raw_count,
         count(*) AS unique_count,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_count,
         count(*) FILTER (WHERE {_VALID}) AS valid_count,
         count(*) FILTER (WHERE {_VALID} AND gender = 'male') AS male_count,
         count(*) FILTER (WHERE {_VALID} AND gender = 'female') AS female_count
  FROM decoded GROUP BY stat_date
),
labels AS (
  SELECT d.stat_date, count(*) AS new_label_count
  FROM decoded d
  WHERE {_VALID} AND NOT EXISTS (SELECT 1 FROM known_labels k WHERE k.imei = d.imei)
  GROUP BY d.stat_date
)"""

DAILY_FUNNEL_BY_DAY_SQL = f"""
WITH {_ALL_DAYS_FUNNEL_CTE}
SELECT f.stat_date, raw_count, unique_count, rejected_count, valid_count, male_count,
       female_count,
       CASE WHEN female_count > 0 THEN male_count::DOUBLE / female_count END AS gender_ratio,
       coalesce(l.new_label_count, 0) AS new_label_count
FROM funnel f LEFT JOIN labels l ON f.stat_date = l.stat_date
"""

STREAM_FUNNEL_COUNTS_SQL = f"""
WITH {_ALL_DAYS_FUNNEL_CTE}
SELECT stat_date, raw_count, unique_count, rejected_count, valid_count, male_count, female_count
FROM funnel
"""

RUN_DAILY_SQL = f"""
WITH {_ALL_DAYS_FUNNEL_CTE}
SELECT f.stat_date, 2017 AS age_year, raw_count, unique_count, rejected_count, valid_count,
       male_count, female_count,
       CASE WHEN female_count > 0 THEN male_count::DOUBLE / female_count END AS gender_ratio,
       coalesce(l.new_label_count, 0) AS new_label_count
FROM funnel f LEFT JOIN labels l ON f.stat_date = l.stat_date
WHERE f.stat_date = '20171220'
"""

REJECT_REASONS_BY_DAY_SQL = f"""
WITH {_decoded('', _DAY_YEAR)}
SELECT stat_date, reject_reason, count(*) AS row_count
FROM decoded WHERE reject_reason IS NOT NULL GROUP BY stat_date, reject_reason
"""

REJECT_SHARE_BY_DAY_SQL = f"""
WITH {_decoded('', _DAY_YEAR)},
per_reason AS (
  SELECT stat_date, reject_reason, count(*) AS row_count FROM decoded
  GROUP BY stat_date, reject_reason
),
per_day AS (SELECT stat_date, count(*) AS unique_count FROM decoded GROUP BY stat_date)
SELECT r.stat_date, r.reject_reason, r.row_count, d.unique_count,
       r.row_count::DOUBLE / d.unique_count AS share
FROM per_reason r JOIN per_day d ON r.stat_date = d.stat_date
WHERE r.reject_reason IS NOT NULL
"""

BACKFILL_DEMOGRAPHICS_SQL = f"""
WITH {_decoded('', _DAY_YEAR)}
SELECT {_DEMO_COLS}, stat_date FROM decoded WHERE {_VALID}
"""

AGE_BAND_SHARE_BY_DAY_SQL = f"""
WITH {_decoded('', _DAY_YEAR)},
banded AS (
  SELECT stat_date,
         CASE WHEN age BETWEEN 7 AND 17 THEN '7-17'
              WHEN age BETWEEN 18 AND 24 THEN '18-24'
              WHEN age BETWEEN 25 AND 34 THEN '25-34'
              WHEN age BETWEEN 35 AND 44 THEN '35-44'
              WHEN age BETWEEN 45 AND 54 THEN '45-54'
              WHEN age BETWEEN 55 AND 64 THEN '55-64'
              WHEN age BETWEEN 65 AND 76 THEN '65-76' END AS age_band
  FROM decoded WHERE {_VALID}
),
counted AS (
  SELECT stat_date, age_band, count(*) AS row_count FROM banded GROUP BY stat_date, age_band
)
SELECT stat_date, age_band, row_count,
       CAST(sum(row_count) OVER (PARTITION BY stat_date) AS BIGINT) AS day_count,
       CAST(row_count AS DOUBLE) / sum(row_count) OVER (PARTITION BY stat_date) AS share
FROM counted
"""

DEVICE_SEX_CHANGES_SQL = f"""
WITH {_decoded('', _DAY_YEAR)},
per_day AS (
  SELECT imei, stat_date,
         CASE WHEN count(*) FILTER (WHERE gender = 'male') > 0
                   AND count(*) FILTER (WHERE gender = 'female') > 0 THEN 'mixed'
              WHEN count(*) FILTER (WHERE gender = 'male') > 0 THEN 'male'
              ELSE 'female' END AS sex
  FROM decoded WHERE {_VALID}
  GROUP BY imei, stat_date
),
ordered AS (
  SELECT imei, stat_date, sex,
         lag(stat_date) OVER (PARTITION BY imei ORDER BY stat_date) AS previous_date,
         lag(sex) OVER (PARTITION BY imei ORDER BY stat_date) AS previous_sex
  FROM per_day
)
SELECT imei, previous_date, stat_date, previous_sex, sex
FROM ordered WHERE previous_sex IS NOT NULL AND previous_sex <> sex
"""

STREAM_QUARANTINE_SQL = f"""
WITH {_decoded('', _DAY_YEAR)}
SELECT raw_imei AS imei, raw_user_id AS user_id, raw_first_id_number AS first_id_number,
       raw_second_id_number AS second_id_number, reject_reason, stat_date
FROM decoded WHERE reject_reason IS NOT NULL
"""

STREAM_NEW_LABELS_SQL = f"""
WITH {_decoded('', _DAY_YEAR)}
SELECT d.imei, CASE WHEN d.gender = 'male' THEN 'male' ELSE 'female' END AS sex, d.stat_date
FROM decoded d
WHERE {_VALID} AND NOT EXISTS (SELECT 1 FROM known_labels k WHERE k.imei = d.imei)
"""

LATEST_DEMOGRAPHICS_SQL = f"""
WITH {_decoded('', _DAY_YEAR)},
demo AS (SELECT {_DEMO_COLS}, stat_date FROM decoded WHERE {_VALID}),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY first_id_number, second_id_number
                               ORDER BY stat_date DESC, uid ASC NULLS LAST,
                                        imei ASC NULLS LAST) AS pos
  FROM demo
)
SELECT {_DEMO_COLS}, stat_date FROM latest WHERE pos = 1
"""

DEMOGRAPHICS_HISTORY_SQL = f"""
WITH {_decoded('', _DAY_YEAR)},
demo AS (SELECT {_DEMO_COLS}, stat_date FROM decoded WHERE {_VALID}),
kept AS (
  SELECT * FROM demo
  QUALIFY row_number() OVER (PARTITION BY first_id_number, second_id_number, stat_date ORDER BY uid, imei) = 1
),
starts AS (
  SELECT * FROM kept
  QUALIFY row(uid, imei) IS DISTINCT FROM
          lag(row(uid, imei)) OVER (PARTITION BY first_id_number, second_id_number ORDER BY stat_date)
)
SELECT first_id_number, second_id_number, birthday, gender, uid, imei, stat_date AS valid_from,
       lead(stat_date) OVER (PARTITION BY first_id_number, second_id_number ORDER BY stat_date) AS valid_to
FROM starts
"""

BIRTH_YEAR_DISTRIBUTION_SQL = f"""
WITH {_decoded('', '2017', dedup=False)}
SELECT CAST(substring(birthday, 1, 4) AS INTEGER) AS birth_year, gender,
       count(DISTINCT (first_id_number, second_id_number)) AS identity_count
FROM decoded WHERE reject_reason IS NULL
GROUP BY 1, 2
"""

MULTI_ACCOUNT_IDENTITIES_SQL = f"""
WITH {_decoded('', '2017', dedup=False)}
SELECT first_id_number, second_id_number, count(DISTINCT uid) AS account_count,
       count(DISTINCT imei) AS device_count, min(stat_date) AS first_day,
       max(stat_date) AS last_day
FROM decoded WHERE reject_reason IS NULL
GROUP BY first_id_number, second_id_number
HAVING count(DISTINCT uid) >= 2
"""

MULTI_IDENTITY_ACCOUNTS_SQL = f"""
WITH {_decoded('', '2017', dedup=False)}
SELECT uid, count(DISTINCT (first_id_number, second_id_number)) AS identity_count,
       count(DISTINCT imei) AS device_count, min(stat_date) AS first_day,
       max(stat_date) AS last_day
FROM decoded WHERE reject_reason IS NULL
GROUP BY uid
HAVING count(DISTINCT (first_id_number, second_id_number)) >= 2
"""

KNOWN_LABEL_CONFLICTS_SQL = """
SELECT imei, count(*) AS row_count, count(*) FILTER (WHERE sex = 1) AS male_rows,
       count(*) FILTER (WHERE sex = 0) AS female_rows
FROM known_labels WHERE imei IS NOT NULL
GROUP BY imei
HAVING count(*) FILTER (WHERE sex = 1) > 0 AND count(*) FILTER (WHERE sex = 0) > 0
"""

SNAPSHOT_DIFF_SQL = f"""
WITH r AS (SELECT DISTINCT first_id_number, second_id_number FROM cert_info
           WHERE stat_date = '20171220' AND {DIGIT_RULE}),
     p AS (SELECT DISTINCT first_id_number, second_id_number FROM cert_info
           WHERE stat_date = '20171219' AND {DIGIT_RULE})
SELECT first_id_number, second_id_number, 'added' AS change FROM r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.first_id_number = r.first_id_number
                  AND p.second_id_number IS NOT DISTINCT FROM r.second_id_number)
UNION ALL
SELECT first_id_number, second_id_number, 'removed' AS change FROM p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.first_id_number = p.first_id_number
                  AND r.second_id_number IS NOT DISTINCT FROM p.second_id_number)
"""

DAILY_NEW_IDENTITIES_SQL = f"""
WITH pairs AS (SELECT DISTINCT stat_date, first_id_number, second_id_number FROM cert_info
               WHERE {DIGIT_RULE}),
     firsts AS (SELECT min(stat_date) AS stat_date FROM pairs
                GROUP BY first_id_number, second_id_number)
SELECT s.stat_date, s.seen_count, coalesce(n.new_count, 0) AS new_count
FROM (SELECT stat_date, count(*) AS seen_count FROM pairs GROUP BY stat_date) s
LEFT JOIN (SELECT stat_date, count(*) AS new_count FROM firsts GROUP BY stat_date) n
  ON s.stat_date = n.stat_date
"""

DEVICE_ACCOUNT_FANOUT_SQL = f"""
WITH links AS (SELECT DISTINCT imei, uid FROM device_uid
               WHERE {_DAY} AND imei IS NOT NULL AND uid IS NOT NULL),
     per_device AS (SELECT imei, count(*) AS accounts FROM links GROUP BY imei)
SELECT accounts, count(*) AS device_count FROM per_device GROUP BY accounts
"""

LATE_ROWS_BY_DAY_SQL = """
SELECT stat_date, count(*) AS total_count,
       count(*) FILTER (WHERE update_time < CAST(strptime(stat_date, '%Y%m%d') AS DATE)
                                            - INTERVAL 1 DAY) AS late_count,
       count(*) FILTER (WHERE update_time IS NULL) AS missing_time_count
FROM cert_info GROUP BY stat_date
"""

DUPLICATE_ROWS_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT imei, user_id, first_id_number, second_id_number, stat_date,
                           update_time FROM cert_info),
     t AS (SELECT stat_date, count(*) AS total_count FROM cert_info GROUP BY stat_date),
     u AS (SELECT stat_date, count(*) AS distinct_count FROM d GROUP BY stat_date)
SELECT t.stat_date, total_count, distinct_count, total_count - distinct_count AS extra_copies
FROM t JOIN u ON t.stat_date = u.stat_date
"""

LEGACY_FUNNEL_COUNTS_SQL = f"""
WITH raw AS (SELECT user_id, first_id_number, second_id_number FROM cert_info WHERE {DIGIT_RULE}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY first_id_number, second_id_number
                               ORDER BY user_id ASC NULLS LAST) AS rn
  FROM raw
),
joined AS (
  SELECT u.imei, u.uid, r.first_id_number, r.second_id_number
  FROM ranked r JOIN device_uid u ON r.user_id = u.uid
  WHERE r.rn = 1 AND u.{_DAY}
),
parsed AS (
  SELECT *, {_trim('first_id_number')} AS first_t,
         {_int(_trim('second_id_number'))} AS second_v
  FROM joined
)
SELECT (SELECT count(*) FROM raw) AS raw_count,
       (SELECT count(*) FROM ranked WHERE rn = 1) AS unique_count,
       (SELECT count(*) FROM joined) AS joined_count,
       (SELECT count(*) FROM parsed
        WHERE imei IS NOT NULL AND second_v IS NOT NULL AND coalesce(length(first_t), 0) >= 14
          AND {_int('substring(first_t, 7, 4)')} IS NOT NULL) AS row_count
"""

_RUN_DATE_CTE = f"""
parts AS (
  SELECT request_id, run_arg, requested_at,
         CASE WHEN coalesce(length(run_arg), 0) >= 8 THEN {_int(_trim('substring(run_arg, 1, 4)'))} END AS y,
         CASE WHEN coalesce(length(run_arg), 0) >= 8 THEN {_int(_trim('substring(run_arg, 5, 2)'))} END AS m,
         CASE WHEN coalesce(length(run_arg), 0) >= 8 THEN {_int(_trim('substring(run_arg, 7, 2)'))} END AS d
  FROM run_requests
),
resolved AS (
  SELECT request_id, run_arg, requested_at,
         CASE WHEN y BETWEEN 1 AND 9999 AND m IS NOT NULL AND d IS NOT NULL THEN
              lpad(CAST(year(make_date(y, 1, 1) + to_months(m - 1) + to_days(d - 1)) AS VARCHAR), 4, '0')
              || strftime(make_date(y, 1, 1) + to_months(m - 1) + to_days(d - 1), '%m%d') END
              AS stat_date,
         CASE WHEN y BETWEEN 1 AND 9999 AND m IS NOT NULL AND d IS NOT NULL THEN y END AS age_year
  FROM parts
)"""

RUN_REQUEST_DATES_SQL = f"""
WITH {_RUN_DATE_CTE}
SELECT request_id, run_arg, stat_date, age_year FROM resolved
"""

SCHEDULED_RUNS_SQL = f"""
WITH {_RUN_DATE_CTE},
{_decoded('stat_date IN (SELECT stat_date FROM resolved)', _DAY_YEAR)},
funnel AS (
  SELECT stat_date,
         CAST(sum(raw_rows) AS BIGINT) AS raw_count,
         count(*) AS unique_count,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_count,
         count(*) FILTER (WHERE {_VALID}) AS valid_count,
         count(*) FILTER (WHERE {_VALID}
                          AND NOT EXISTS (SELECT 1 FROM known_labels k
                                          WHERE k.imei = decoded.imei)) AS new_label_count
  FROM decoded GROUP BY stat_date
)
SELECT r.request_id, r.run_arg,
       CASE WHEN r.stat_date IS NULL THEN 'bad_arg' ELSE 'ok' END AS status,
       r.stat_date,
       CASE WHEN r.stat_date IS NOT NULL THEN coalesce(f.raw_count, 0) END AS raw_count,
       CASE WHEN r.stat_date IS NOT NULL THEN coalesce(f.unique_count, 0) END AS unique_count,
       CASE WHEN r.stat_date IS NOT NULL THEN coalesce(f.rejected_count, 0) END AS rejected_count,
       CASE WHEN r.stat_date IS NOT NULL THEN coalesce(f.valid_count, 0) END AS valid_count,
       CASE WHEN r.stat_date IS NOT NULL THEN coalesce(f.new_label_count, 0) END AS new_label_count
FROM resolved r LEFT JOIN funnel f ON r.stat_date = f.stat_date
"""

EXPORT_DEMOGRAPHICS_TEXT_SQL = f"""
WITH {_DEMO_CTE}
SELECT concat_ws(chr(1), coalesce(imei, '\\N'), coalesce(CAST(uid AS VARCHAR), '\\N'),
                 coalesce(first_id_number, '\\N'), coalesce(second_id_number, '\\N'),
                 coalesce(birthday, '\\N'), coalesce(CAST(age AS VARCHAR), '\\N'),
                 coalesce(gender, '\\N')) AS value
FROM demo
"""

EXPORT_NEW_LABELS_TEXT_SQL = f"""
WITH {_NEW_LABELS_CTE}
SELECT concat_ws(chr(1), coalesce(imei, '\\N'), coalesce(sex, '\\N')) AS value FROM fresh
"""

DEMOGRAPHICS_TEXT_ROUNDTRIP_SQL = f"""
WITH {_DEMO_CTE}
SELECT {_DEMO_COLS}, '20171220' AS stat_date FROM demo
"""

OVERWRITE_TABLE_SEQUENCE_SQL = NEW_LABELS_SQL

LINKED_DEVICE_AT_UPDATE_SQL = f"""
WITH links AS (
  SELECT uid, stat_date AS link_date, min({_trim('imei')}) AS linked_imei
  FROM device_uid WHERE uid IS NOT NULL AND imei IS NOT NULL GROUP BY ALL
)
SELECT user_id, imei, stat_date, update_time, link_date, linked_imei
FROM cert_info ASOF LEFT JOIN links ON user_id = uid AND strftime(update_time, '%Y%m%d') >= link_date
"""

_AS_TYPED = {part: _trim(f"translate({part}, '０１２３４５６７８９', '0123456789')")
             for part in ("first_id_number", "second_id_number")}

# DuckDB's distance counts bytes, so each character beyond ASCII becomes a single one.
_ASCII = {text: rf"regexp_replace({text}, '[^\x00-\x7F]', chr(1), 'g')" for text in ("first_t", "v.first_id_number")}
_DISTANCE = f"levenshtein({_ASCII['first_t']}, {_ASCII['v.first_id_number']})"

# Every lost pair is compared with every valid identity of the same second part.
REPAIR_IDENTITIES_SQL = f"""
WITH {_decoded('', '2017', dedup=False)},
valid AS (SELECT DISTINCT first_id_number, second_id_number FROM decoded WHERE reject_reason IS NULL),
lost AS (
  SELECT first_id_number, second_id_number FROM cert_info WHERE NOT {DIGIT_RULE}
  UNION ALL
  SELECT raw_first_id_number, raw_second_id_number FROM decoded WHERE reject_reason IN ('short_id', 'bad_birth_year')
),
typed AS (
  SELECT first_id_number AS raw_first_id, second_id_number AS raw_second_id, {_AS_TYPED['first_id_number']} AS first_t,
         {_AS_TYPED['second_id_number']} AS second_t, count(*) AS record_count
  FROM lost WHERE first_id_number IS NOT NULL AND second_id_number IS NOT NULL GROUP BY ALL
),
fits AS (
  SELECT t.*, v.*, {_DISTANCE} AS distance
  FROM typed t JOIN valid v ON v.second_id_number = coalesce(CAST({_int('second_t')} AS VARCHAR), second_t)
  WHERE {_DISTANCE} <= 1
)
SELECT raw_first_id, raw_second_id, first_id_number, second_id_number, record_count FROM fits
QUALIFY distance = 0 OR count(*) OVER (PARTITION BY raw_first_id, raw_second_id) = 1
"""

STREAM_SEX_CHANGE_ALERTS_SQL = f"""
WITH {_decoded('', '2017', dedup=False, day='update_time')},
timed AS (SELECT DISTINCT imei, gender, stat_date AS at FROM decoded WHERE reject_reason IS NULL AND stat_date IS NOT NULL)
SELECT DISTINCT m.imei FROM timed m JOIN timed f ON m.imei = f.imei AND m.gender = 'male' AND f.gender = 'female'
WHERE m.at BETWEEN f.at - INTERVAL 3 DAY AND f.at + INTERVAL 3 DAY
"""

STREAM_CONFIRMED_LINKS_SQL = f"""
SELECT stat_date, user_id, {_trim('imei')} AS imei FROM cert_info WHERE user_id IS NOT NULL AND imei IS NOT NULL
INTERSECT
SELECT stat_date, uid, {_trim('imei')} FROM device_uid WHERE uid IS NOT NULL AND imei IS NOT NULL
"""

# Query name -> SQL computing the same rows (compared as multisets).
EQUIVALENT_SQL: dict[str, str] = {
    "daily_demographics": DAILY_DEMOGRAPHICS_SQL,
    "new_labels": NEW_LABELS_SQL,
    "device_demographics": DEVICE_DEMOGRAPHICS_SQL,
    "run_daily": RUN_DAILY_SQL,
    "backfill_demographics": BACKFILL_DEMOGRAPHICS_SQL,
    "scheduled_runs": SCHEDULED_RUNS_SQL,
    "export_demographics_text": EXPORT_DEMOGRAPHICS_TEXT_SQL,
    "export_new_labels_text": EXPORT_NEW_LABELS_TEXT_SQL,
    "daily_quarantine": DAILY_QUARANTINE_SQL,
    "demographics_text_roundtrip": DEMOGRAPHICS_TEXT_ROUNDTRIP_SQL,
    "decode_identities": DECODE_IDENTITIES_SQL,
    "filter_age_band": FILTER_AGE_BAND_SQL,
    "dedup_identities": DEDUP_IDENTITIES_SQL,
    "run_request_dates": RUN_REQUEST_DATES_SQL,
    "gender_ratio": GENDER_RATIO_SQL,
    "label_coverage": LABEL_COVERAGE_SQL,
    "legacy_funnel_counts": LEGACY_FUNNEL_COUNTS_SQL,
    "sex_code_roundtrip": SEX_CODE_ROUNDTRIP_SQL,
    "daily_funnel_by_day": DAILY_FUNNEL_BY_DAY_SQL,
    "reject_reasons_by_day": REJECT_REASONS_BY_DAY_SQL,
    "reject_share_by_day": REJECT_SHARE_BY_DAY_SQL,
    "age_gender_distribution": AGE_GENDER_DISTRIBUTION_SQL,
    "birth_year_distribution": BIRTH_YEAR_DISTRIBUTION_SQL,
    "shared_devices": SHARED_DEVICES_SQL,
    "multi_account_identities": MULTI_ACCOUNT_IDENTITIES_SQL,
    "multi_identity_accounts": MULTI_IDENTITY_ACCOUNTS_SQL,
    "known_label_conflicts": KNOWN_LABEL_CONFLICTS_SQL,
    "label_agreement": LABEL_AGREEMENT_SQL,
    "new_label_conflicts": NEW_LABEL_CONFLICTS_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "daily_new_identities": DAILY_NEW_IDENTITIES_SQL,
    "latest_demographics": LATEST_DEMOGRAPHICS_SQL,
    "demographics_history": DEMOGRAPHICS_HISTORY_SQL,
    "device_account_fanout": DEVICE_ACCOUNT_FANOUT_SQL,
    "late_rows_by_day": LATE_ROWS_BY_DAY_SQL,
    "duplicate_rows_by_day": DUPLICATE_ROWS_BY_DAY_SQL,
    "linked_device_profiles": LINKED_DEVICE_PROFILES_SQL,
    "age_band_share_by_day": AGE_BAND_SHARE_BY_DAY_SQL,
    "device_sex_changes": DEVICE_SEX_CHANGES_SQL,
    "scan_cert_snapshot": SCAN_CERT_SNAPSHOT_SQL,
    "scan_cert_history": SCAN_CERT_HISTORY_SQL,
    "scan_device_snapshot": SCAN_DEVICE_SNAPSHOT_SQL,
    "scan_known_labels": SCAN_KNOWN_LABELS_SQL,
    "overwrite_partition_sequence": DEMOGRAPHICS_TEXT_ROUNDTRIP_SQL,
    "overwrite_table_sequence": OVERWRITE_TABLE_SEQUENCE_SQL,
    "filter_digit_prefix": FILTER_DIGIT_PREFIX_SQL,
    "linked_device_at_update": LINKED_DEVICE_AT_UPDATE_SQL,
    "repair_identities": REPAIR_IDENTITIES_SQL,
}
