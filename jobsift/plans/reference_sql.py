"""Reference SQL (DuckDB dialect) for the batch jobs, over the intake tables as views.

Each constant states what one job of :mod:`jobsift.plans.jobs` returns, written
independently of the Spark code as plain SQL over ``bulletin_files``,
``json_posting_files``, ``csv_posting_files`` and ``media_files``. Tests run them in
DuckDB and compare the rows with the Spark jobs. The regular expressions are the
documented bulletin rules, written in RE2 syntax (no lookaround), which DuckDB and
Java read alike.
"""

from __future__ import annotations

# Posting fields of every bulletin listing (one row per listing), as a CTE body over ``src``.
_FIELDS_FROM_SRC = r"""
flat_src AS (
  SELECT path, modification_time, length, value,
         regexp_replace(value, '\r\n|[\r\n\t\f\x0B\xA0]', ' ', 'g') AS flat
  FROM src
),
raw_fields AS (
  SELECT path, modification_time, length, value, flat,
    nullif(regexp_extract(value, '([^\t\n\x0B\f\r \xA0\x{FEFF}](?:[^\r\n]*[^\t\n\x0B\f\r \xA0])?)', 1), '') AS file_name,
    coalesce(nullif(regexp_extract(flat, 'Class Code: +(\d+)', 1), ''),
             nullif(regexp_extract(flat, 'JOB NUMBER +(\d+)', 1), '')) AS classcode,
    nullif(regexp_extract(flat, '\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?) *(?:to|-) *\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?)(?: +and +\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?) +to +\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?))?', 1), '') AS pay_low,
    coalesce(
      nullif(regexp_extract(flat, '\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?) *(?:to|-) *\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?)(?: +and +\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?) +to +\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?))?', 4), ''),
      nullif(regexp_extract(flat, '\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?) *(?:to|-) *\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?)(?: +and +\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?) +to +\$(\d{1,3}(?:,\d{3})+(?:\.\d\d)?))?', 2), '')) AS pay_high,
    nullif(regexp_extract(flat, 'Open [Dd]ate: +(\d\d-\d\d-\d\d)\b', 1), '') AS open_mdy,
    nullif(regexp_extract(flat, 'OPENING DATE +(\d\d/\d\d/\d{4})', 1), '') AS open_portal,
    nullif(regexp_extract(flat, '((?:JANUARY|FEBRUARY|MARCH|APRIL|MAY|JUNE|JULY|AUGUST|SEPTEMBER|OCTOBER|NOVEMBER|DECEMBER) \d{1,2}, \d{4})', 1), '') AS close_classic,
    nullif(regexp_extract(flat, 'to \d{1,2}:\d\d [ap]\.m\.,? [A-Z][a-z]+, ([A-Z][a-z]+ \d{1,2}, \d{4})', 1), '') AS close_portal,
    nullif(trim(regexp_extract(flat, '(?s)REQUIREMENT(?:S|\(S\))?/ ?MINIMUM QUALIFICATION(?:S|\(S\))?(.*)PROCESS NOTE', 1)), '') AS req,
    coalesce(nullif(trim(regexp_extract(flat, '(?s)NOTES?:(.*?)DUTIES', 1)), ''),
             nullif(trim(regexp_extract(flat, '(?s)NOTES:(.*?)NOTICE:', 1)), '')) AS notes,
    nullif(trim(regexp_extract(flat, '(?s)DUTIES:?(.*?)REQ[A-Z]', 1)), '') AS duties,
    regexp_extract_all(flat, '([A-Z][a-z]+) \. ', 1) AS parts_all,
    nullif(regexp_extract(flat, '\b(One|Two|Three|Four|Five|Six|Seven|Eight|Nine|Ten|one|two|three|four|five) years? of full[- ]time', 1), '') AS experience_length,
    nullif(regexp_extract(flat, 'JOB TYPE +(FULL|PART)-TIME', 1), '') AS job_word,
    nullif(regexp_extract(flat, '\b(One|Two|Three|Four|Five|Six|Seven|Eight|Nine|Ten|one|two|three|four|five)[- ]years? (?:college|university)', 1), '') AS education_length,
    lower(nullif(regexp_extract(flat, '(?i)\b(college or university|high school|trade school|college|university)\b', 1), '')) AS school_type,
    CASE WHEN value IS NULL THEN NULL
         WHEN regexp_matches(flat, '(?i)applications? will only be accepted on-?line') THEN 'Online'
         ELSE 'Mail or In Person' END AS application_location
  FROM flat_src
),
fields AS (
  SELECT path, modification_time, length, value, flat,
    file_name,
    file_name AS position,
    classcode,
    TRY_CAST(replace(pay_low, ',', '') AS DOUBLE) AS salary_start,
    TRY_CAST(replace(pay_high, ',', '') AS DOUBLE) AS salary_end,
    coalesce(
      CAST(try_strptime(substr(open_mdy, 1, 6) || CASE WHEN CAST(substr(open_mdy, 7, 2) AS INT) >= 69 THEN '19' ELSE '20' END
                        || substr(open_mdy, 7, 2), '%m-%d-%Y') AS DATE),
      CAST(try_strptime(open_portal, '%m/%d/%Y') AS DATE)) AS start_date,
    coalesce(CAST(try_strptime(close_classic, '%B %d, %Y') AS DATE),
             CAST(try_strptime(close_portal, '%B %d, %Y') AS DATE)) AS end_date,
    req, notes, duties,
    CASE WHEN len(parts_all) > 0 THEN array_to_string(parts_all, ', ') END AS selection,
    CASE WHEN len(parts_all) > 0 THEN parts_all END AS parts,
    experience_length,
    CASE job_word WHEN 'FULL' THEN 'Full-time' WHEN 'PART' THEN 'Part-time' END AS job_type,
    education_length, school_type, application_location
  FROM raw_fields
)"""

POSTING_COLUMNS = (
    "file_name, position, classcode, salary_start, salary_end, start_date, end_date, req, notes, duties, "
    "selection, experience_length, job_type, education_length, school_type, application_location"
)

# Every listing's posting fields.
ALL_LISTINGS_FIELDS_CTE = "WITH src AS (SELECT * FROM bulletin_files),\n" + _FIELDS_FROM_SRC

# Current postings: the latest listing of each distinct path, then its fields.
CURRENT_POSTINGS_CTE = (
    "WITH src AS (SELECT * FROM bulletin_files "
    "QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1),\n" + _FIELDS_FROM_SRC
)

EXTRACT_POSTINGS_SQL = f"{ALL_LISTINGS_FIELDS_CTE}\nSELECT path, modification_time, {POSTING_COLUMNS} FROM fields"


def single_field_sql(columns: str) -> str:
    """Path, modification time and the given field columns of every listing."""
    return f"{ALL_LISTINGS_FIELDS_CTE}\nSELECT path, modification_time, {columns} FROM fields"


EXTRACT_FIELD_SQL = {
    "extract_file_name": single_field_sql("file_name"),
    "extract_position": single_field_sql("position"),
    "extract_classcode": single_field_sql("classcode"),
    "extract_salary": single_field_sql("salary_start, salary_end"),
    "extract_start_date": single_field_sql("start_date"),
    "extract_end_date": single_field_sql("end_date"),
    "extract_requirements": single_field_sql("req"),
    "extract_notes": single_field_sql("notes"),
    "extract_duties": single_field_sql("duties"),
    "extract_selection": single_field_sql("selection, parts"),
    "extract_experience_length": single_field_sql("experience_length"),
    "extract_education_length": single_field_sql("education_length"),
    "extract_application_location": single_field_sql("application_location"),
    "extract_job_type": single_field_sql("job_type"),
    "extract_school_type": single_field_sql("school_type"),
}

DEDUPE_BULLETIN_LISTINGS_SQL = """
SELECT DISTINCT path, modification_time, length, value FROM bulletin_files
"""

LATEST_BULLETIN_VERSION_SQL = """
SELECT DISTINCT path, modification_time, length, value FROM bulletin_files
QUALIFY modification_time = max(modification_time) OVER (PARTITION BY path)
"""

EDITED_BULLETIN_REPORT_SQL = """
WITH v AS (SELECT DISTINCT path, modification_time, length, value FROM bulletin_files),
agg AS (SELECT path, count(*) AS versions, min(modification_time) AS first_modified,
               max(modification_time) AS last_modified FROM v GROUP BY path HAVING count(*) >= 2)
SELECT a.path, a.versions, a.first_modified, a.last_modified,
       f.length AS first_length, l.length AS last_length, f.value <> l.value AS text_changed
FROM agg a
JOIN v f ON f.path = a.path AND f.modification_time = a.first_modified
JOIN v l ON l.path = a.path AND l.modification_time = a.last_modified
"""

SALARY_RANGE_BY_CLASSCODE_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT classcode, count(*) AS postings, count(salary_start) AS with_salary,
       min(salary_start) AS min_salary_start, max(salary_end) AS max_salary_end,
       avg(salary_start) AS avg_salary_start
FROM fields WHERE classcode IS NOT NULL GROUP BY classcode
"""

POSTINGS_PER_MONTH_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS postings,
       count(DISTINCT classcode) AS classcodes,
       count(*) FILTER (WHERE application_location = 'Online') AS online
FROM fields WHERE start_date IS NOT NULL GROUP BY 1
"""

OPEN_POSTINGS_ON_DATE_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT path, file_name, classcode, start_date, end_date FROM fields
WHERE start_date <= DATE '2020-06-15' AND DATE '2020-06-15' <= end_date
"""

FILING_PERIOD_STATS_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT CAST(year(start_date) AS INT) AS open_year, count(*) AS postings,
       CAST(min(end_date - start_date) AS INT) AS min_days, CAST(max(end_date - start_date) AS INT) AS max_days,
       avg(end_date - start_date) AS avg_days
FROM fields WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date GROUP BY 1
"""

SELECTION_COMPONENT_COUNTS_SQL = f"""{CURRENT_POSTINGS_CTE},
words AS (SELECT path, unnest(parts) AS part FROM fields WHERE parts IS NOT NULL)
SELECT part, count(*) AS occurrences, count(DISTINCT path) AS bulletins FROM words GROUP BY part
"""

EXPERIENCE_REQUIREMENT_COUNTS_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT CASE lower(experience_length) WHEN 'one' THEN 1 WHEN 'two' THEN 2 WHEN 'three' THEN 3 WHEN 'four' THEN 4
         WHEN 'five' THEN 5 WHEN 'six' THEN 6 WHEN 'seven' THEN 7 WHEN 'eight' THEN 8 WHEN 'nine' THEN 9
         WHEN 'ten' THEN 10 END AS years,
       count(*) AS postings
FROM fields GROUP BY 1
"""

SCHOOL_TYPE_BY_JOB_TYPE_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT job_type, school_type, count(*) AS postings FROM fields GROUP BY job_type, school_type
"""

_TITLE = r"upper(regexp_replace(position, '[\t\n\x0B\f\r \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))"

TOP_TITLES_BY_POSTINGS_SQL = f"""{CURRENT_POSTINGS_CTE},
t AS (SELECT {_TITLE} AS title, count(*) AS postings FROM fields WHERE position IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, title) AS INT) AS rank, title, postings
FROM t QUALIFY rank <= 20
"""

CLASSCODE_TITLE_CONFLICTS_SQL = f"""{CURRENT_POSTINGS_CTE},
t AS (SELECT classcode, {_TITLE} AS title FROM fields WHERE classcode IS NOT NULL AND position IS NOT NULL)
SELECT classcode, list_sort(list(DISTINCT title)) AS titles, count(*) AS postings
FROM t GROUP BY classcode HAVING count(DISTINCT title) >= 2
"""

REQUIREMENT_TERM_COUNTS_SQL = f"""{CURRENT_POSTINGS_CTE},
terms AS (SELECT path, lower(unnest(regexp_extract_all(req, '[A-Za-z]{{3,}}'))) AS term FROM fields WHERE req IS NOT NULL),
c AS (SELECT term, count(*) AS occurrences, count(DISTINCT path) AS bulletins FROM terms GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term) AS INT) AS rank, term, occurrences, bulletins
FROM c QUALIFY rank <= 50
"""

SALARY_BAND_COUNTS_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT floor(salary_start / 10000) * 10000 AS band_low, count(*) AS postings,
       count(DISTINCT classcode) AS classcodes, avg(salary_end - salary_start) AS avg_width
FROM fields WHERE salary_start IS NOT NULL GROUP BY 1
"""

VALIDATE_POSTING_RANGES_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT path, 'salary_inverted' AS "check", salary_start, salary_end, start_date, end_date
FROM fields WHERE salary_start > salary_end
UNION ALL
SELECT path, 'dates_inverted' AS "check", salary_start, salary_end, start_date, end_date
FROM fields WHERE end_date < start_date
"""

LATEST_POSTING_PER_CLASSCODE_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT classcode, path, file_name, start_date, end_date, salary_start, salary_end
FROM fields WHERE classcode IS NOT NULL AND start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY classcode ORDER BY start_date DESC, modification_time DESC, path) = 1
"""

SAMPLE_BULLETINS_PER_CLASSCODE_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT classcode, path, sha256(path) AS pick, file_name
FROM fields WHERE classcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY classcode ORDER BY sha256(path), path) <= 3
"""

REPOST_SALARY_CHANGE_SQL = f"""{CURRENT_POSTINGS_CTE},
o AS (
  SELECT path, classcode, start_date, salary_start,
         lag(path) OVER w AS prev_path, lag(start_date) OVER w AS prev_start_date,
         lag(salary_start) OVER w AS prev_salary_start
  FROM fields WHERE classcode IS NOT NULL AND start_date IS NOT NULL AND salary_start IS NOT NULL
  WINDOW w AS (PARTITION BY classcode ORDER BY start_date, path)
)
SELECT path, classcode, start_date, salary_start, prev_path, prev_start_date, prev_salary_start,
       salary_start - prev_salary_start AS change
FROM o WHERE prev_path IS NOT NULL
"""

REPOST_CAMPAIGNS_SQL = f"""{CURRENT_POSTINGS_CTE},
o AS (SELECT classcode, start_date,
             CASE WHEN lag(start_date) OVER w IS NULL OR start_date - lag(start_date) OVER w > 180 THEN 1 ELSE 0 END AS new
      FROM fields WHERE classcode IS NOT NULL AND start_date IS NOT NULL
      WINDOW w AS (PARTITION BY classcode ORDER BY start_date)),
n AS (SELECT classcode, start_date,
             sum(new) OVER (PARTITION BY classcode ORDER BY start_date, new DESC ROWS UNBOUNDED PRECEDING) AS campaign FROM o)
SELECT classcode, CAST(campaign AS INT) AS campaign, min(start_date) AS first_start, max(start_date) AS last_start,
       count(*) AS postings
FROM n GROUP BY classcode, campaign
"""

POSTINGS_OPEN_PER_DAY_SQL = f"""{CURRENT_POSTINGS_CTE},
v AS (SELECT path, start_date, end_date FROM fields
      WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date AND end_date - start_date <= 366),
d AS (SELECT path, end_date, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day FROM v)
SELECT day, count(*) AS open_postings, count(*) FILTER (WHERE end_date = day) AS closing FROM d GROUP BY day
"""

TEXT_HYGIENE_REPORT_SQL = r"""
WITH b AS (SELECT path, modification_time, value,
  2 * len(regexp_extract_all(value, '\r\n')) AS crlf2,
  len(regexp_extract_all(value, '\r')) AS cr,
  len(regexp_extract_all(value, '\n')) AS lf
  FROM bulletin_files)
SELECT path, modification_time,
  CASE WHEN cr = 0 AND lf = 0 THEN 'none'
       WHEN crlf2 / 2 = cr AND cr = lf THEN 'crlf'
       WHEN cr = 0 THEN 'lf' ELSE 'mixed' END AS line_ending,
  starts_with(value, chr(65279)) AS has_bom,
  CAST(len(regexp_extract_all(value, '\xA0')) AS BIGINT) AS nbsp,
  CAST(len(regexp_extract_all(value, '\t')) AS BIGINT) AS tabs,
  CAST(len(regexp_extract_all(value, '[^\x00-\x7F]')) AS BIGINT) AS non_ascii,
  CAST(CASE WHEN value = '' THEN 0 ELSE 1 + cr + lf - crlf2 / 2 END AS BIGINT) AS lines,
  CASE WHEN nullif(regexp_extract(value, '([^\t\n\x0B\f\r \xA0\x{FEFF}](?:[^\r\n]*[^\t\n\x0B\f\r \xA0])?)', 1), '') = 'SALARY' THEN 'portal'
       WHEN regexp_matches(regexp_replace(value, '\r\n|[\r\n\t\f\x0B\xA0]', ' ', 'g'), 'Class Code:|Open Date:') THEN 'classic'
       ELSE 'other' END AS layout
FROM b
"""

_MEDIA_CURRENT = r"""
WITH cur AS (
  SELECT DISTINCT path, length, content FROM media_files
  QUALIFY modification_time = max(modification_time) OVER (PARTITION BY path)
),
k AS (
  SELECT path, length, content,
    CASE lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '\.([^.]*)$', 1))
      WHEN 'pdf' THEN 'pdf' WHEN 'png' THEN 'png' WHEN 'jpg' THEN 'jpg' WHEN 'jpeg' THEN 'jpg' WHEN 'mp4' THEN 'mp4'
      ELSE 'other' END AS kind,
    CASE WHEN substr(hex(content), 1, 8) = '25504446' THEN 'pdf'
         WHEN substr(hex(content), 1, 8) = '89504E47' THEN 'png'
         WHEN substr(hex(content), 1, 6) = 'FFD8FF' THEN 'jpg'
         WHEN substr(hex(content), 9, 8) = '66747970' THEN 'mp4'
         ELSE 'unknown' END AS detected,
    sha256(content) AS sha
  FROM cur
)"""

MEDIA_KIND_SUMMARY_SQL = _MEDIA_CURRENT + """
SELECT kind, count(*) AS files, sum(length) AS bytes, count(DISTINCT sha) AS distinct_contents, max(length) AS max_length
FROM k GROUP BY kind
"""

MEDIA_SIGNATURE_MISMATCH_SQL = _MEDIA_CURRENT + """
SELECT path, kind, detected, length FROM k
WHERE detected <> kind AND NOT (kind = 'other' AND detected = 'unknown')
"""

DUPLICATE_MEDIA_CONTENT_SQL = _MEDIA_CURRENT + """
SELECT sha AS sha256, count(*) AS copies, any_value(length) AS length, list_sort(list(path)) AS paths
FROM k GROUP BY sha HAVING count(*) >= 2
"""

QUARANTINE_CORRUPT_JSON_SQL = r"""
WITH b AS (SELECT path, modification_time, body, regexp_replace(body, '^\x{FEFF}', '') AS t FROM json_posting_files)
SELECT path, modification_time, CAST(length(body) AS BIGINT) AS chars,
       CASE WHEN NOT regexp_matches(t, '[^\t\n\x0B\f\r ]') THEN 'empty' ELSE 'invalid_json' END AS reason
FROM b
WHERE NOT regexp_matches(t, '[^\t\n\x0B\f\r ]') OR json_valid(t) IS NOT TRUE
"""

# Query name -> reference SQL, for the jobs whose result SQL states exactly.
REFERENCE_SQL: dict[str, str] = {
    "extract_postings": EXTRACT_POSTINGS_SQL,
    **EXTRACT_FIELD_SQL,
    "dedupe_bulletin_listings": DEDUPE_BULLETIN_LISTINGS_SQL,
    "latest_bulletin_version": LATEST_BULLETIN_VERSION_SQL,
    "edited_bulletin_report": EDITED_BULLETIN_REPORT_SQL,
    "salary_range_by_classcode": SALARY_RANGE_BY_CLASSCODE_SQL,
    "postings_per_month": POSTINGS_PER_MONTH_SQL,
    "open_postings_on_date": OPEN_POSTINGS_ON_DATE_SQL,
    "filing_period_stats": FILING_PERIOD_STATS_SQL,
    "selection_component_counts": SELECTION_COMPONENT_COUNTS_SQL,
    "experience_requirement_counts": EXPERIENCE_REQUIREMENT_COUNTS_SQL,
    "school_type_by_job_type": SCHOOL_TYPE_BY_JOB_TYPE_SQL,
    "top_titles_by_postings": TOP_TITLES_BY_POSTINGS_SQL,
    "classcode_title_conflicts": CLASSCODE_TITLE_CONFLICTS_SQL,
    "requirement_term_counts": REQUIREMENT_TERM_COUNTS_SQL,
    "salary_band_counts": SALARY_BAND_COUNTS_SQL,
    "validate_posting_ranges": VALIDATE_POSTING_RANGES_SQL,
    "latest_posting_per_classcode": LATEST_POSTING_PER_CLASSCODE_SQL,
    "sample_bulletins_per_classcode": SAMPLE_BULLETINS_PER_CLASSCODE_SQL,
    "repost_salary_change": REPOST_SALARY_CHANGE_SQL,
    "repost_campaigns": REPOST_CAMPAIGNS_SQL,
    "postings_open_per_day": POSTINGS_OPEN_PER_DAY_SQL,
    "text_hygiene_report": TEXT_HYGIENE_REPORT_SQL,
    "media_kind_summary": MEDIA_KIND_SUMMARY_SQL,
    "media_signature_mismatch": MEDIA_SIGNATURE_MISMATCH_SQL,
    "duplicate_media_content": DUPLICATE_MEDIA_CONTENT_SQL,
    "quarantine_corrupt_json": QUARANTINE_CORRUPT_JSON_SQL,
}

_PUBLISHED = (
    "file_name, start_date, end_date, salary_start, salary_end, classcode, req, notes, duties, selection, "
    "experience_length, education_length, application_location"
)

UPSERT_POSTINGS_BY_PATH_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT path, modification_time, {_PUBLISHED} FROM fields
"""

PARTITIONED_PUBLISH_BY_YEAR_SQL = f"""{CURRENT_POSTINGS_CTE}
SELECT path, CAST(year(start_date) AS INT) AS open_year, {_PUBLISHED} FROM fields
"""

QUARANTINE_UNPARSED_BULLETINS_SQL = f"""{ALL_LISTINGS_FIELDS_CTE}
SELECT path, modification_time, length,
       CASE WHEN file_name IS NULL THEN 'blank' ELSE 'no_fields' END AS reason
FROM fields
WHERE file_name IS NULL
   OR (classcode IS NULL AND start_date IS NULL AND end_date IS NULL AND salary_start IS NULL)
"""

REFERENCE_SQL.update(
    {
        "upsert_postings_by_path": UPSERT_POSTINGS_BY_PATH_SQL,
        "partitioned_publish_by_year": PARTITIONED_PUBLISH_BY_YEAR_SQL,
        "quarantine_unparsed_bulletins": QUARANTINE_UNPARSED_BULLETINS_SQL,
    }
)
