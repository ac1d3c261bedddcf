"""Reference SQL for the reports, written for DuckDB over the input tables.

Each constant states, in plain SQL over views named like the input
tables, what one report returns. The test suite runs them in DuckDB and
compares the Spark results with them. The helpers below expand to the
same parsing rules as ``clinilake.functions`` (outer white space, plain
decimals, the three date layouts, title case).
"""

from __future__ import annotations

from clinilake.sources.tables import RAW_TABLES

_WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(x: str) -> str:
    return f"lower({_strip(x)})"


def _num(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_DECIMAL}') AND NOT isinf(TRY_CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _ts(x: str) -> str:
    return (
        f"coalesce("
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d') END, "
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END, "
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({x}, '%m/%d/%Y') END)"
    )


def _date(x: str) -> str:
    return (
        f"CAST(coalesce("
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d') END, "
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({x}, '%m/%d/%Y') END) AS DATE)"
    )


def _title(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all({_strip(x)}, '(\\pL+|\\PL+)'), "
        f"lambda r: CASE WHEN regexp_matches(r, '^\\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END"
    )


def _java_double(x: str) -> str:
    """A double printed as Java prints it (``15.0``, ``1.0E7``, ``5.0E-4``)."""
    e = f"CAST(floor(log10(abs({x}))) AS INTEGER)"
    m = f"({x} / pow(10, {e}))"
    sci = f"(CASE WHEN {m} = trunc({m}) THEN CAST(CAST({m} AS BIGINT) AS VARCHAR) || '.0' ELSE CAST({m} AS VARCHAR) END) || 'E' || CAST({e} AS VARCHAR)"
    return f"(CASE WHEN {x} <> 0 AND (abs({x}) >= 1e7 OR abs({x}) < 1e-3) THEN {sci} ELSE CAST({x} AS VARCHAR) END)"


def _u(x: str, alias: str | None = None) -> str:
    return f"coalesce({x}, 'unknown') AS {alias or x}"


# Cleaned inputs as common table expressions.
_CLEAN_ALPHA = (
    "clean_alpha AS (SELECT DISTINCT "
    + ", ".join(_u(c) for c in ("patient_id", "first_name", "last_name", "sex", "date_of_birth"))
    + " FROM site_alpha_patients)"
)
_CLEAN_BETA = (
    "clean_beta AS (SELECT DISTINCT "
    + ", ".join([_u("patientID", "patientid"), _u("gender"), _u("birthdate"), _u("name['given']", "name_given"), _u("name['family']", "name_family")])
    + " FROM site_beta_patients)"
)
_STACKED = (
    "stacked AS (SELECT patient_id, first_name, last_name, sex AS gender, date_of_birth AS birth_date, 'alpha' AS site, 0 AS r FROM clean_alpha "
    "UNION ALL SELECT patientid, name_given, name_family, gender, birthdate, 'beta', 1 FROM clean_beta)"
)
_MASTER = (
    "master AS (SELECT patient_id, first_name, last_name, gender, birth_date, site FROM ("
    "SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY r, first_name, last_name, gender, birth_date) AS rn FROM stacked) WHERE rn = 1)"
)
_MASTER_CTES = f"{_CLEAN_ALPHA}, {_CLEAN_BETA}, {_STACKED}, {_MASTER}"

_LAB_TEXT = ("patient_ref", "test_name", "test_value", "unit", "collection_date", "reference_range_low", "reference_range_high")
_CLEAN_LABS = (
    "clean_labs AS (SELECT DISTINCT result_id, "
    + ", ".join(_u(c) for c in _LAB_TEXT)
    + ", received_at, "
    + _u("result_comment")
    + " FROM site_gamma_lab_results)"
)
_READINGS = (
    "readings AS (SELECT result_id, received_at, patient_ref AS patient_id, "
    f"{_norm('test_name')} AS test, {_num('test_value')} AS value, {_ts('collection_date')} AS taken_at FROM clean_labs)"
)
_FLAGGED = (
    "flagged AS (SELECT r.*, g.normal_low, g.normal_high, g.critical_low, g.critical_high "
    "FROM readings r LEFT JOIN lab_test_ranges g ON r.test = g.test_name)"
)
_LAB_CTES = f"{_CLEAN_LABS}, {_READINGS}, {_FLAGGED}"

_VARIANT_TEXT = ("patient_ref", "gene", "chromosome", "ref_allele", "alt_allele", "clinical_significance", "read_depth", "allele_frequency")
_CLEAN_VARIANTS = (
    "clean_variants AS (SELECT DISTINCT variant_id, "
    + ", ".join(_u(c) for c in _VARIANT_TEXT[:4])
    + ", position, "
    + ", ".join(_u(c) for c in _VARIANT_TEXT[4:])
    + " FROM genomics_variants)"
)
_KEPT = (
    "kept AS (SELECT variant_id, patient_ref AS patient_id, gene, chromosome, position, ref_allele, alt_allele, "
    f"{_title('clinical_significance')} AS clinical_significance, {_num('read_depth')} AS read_depth, "
    f"{_num('allele_frequency')} AS allele_frequency FROM clean_variants "
    f"WHERE {_num('read_depth')} > 10 AND {_num('allele_frequency')} > 0.2 "
    f"AND {_norm('clinical_significance')} IN ('pathogenic', 'likely pathogenic'))"
)
_VARIANT_CTES = f"{_CLEAN_VARIANTS}, {_KEPT}"

_CLEAN_DIAGNOSES = (
    "clean_diagnoses AS (SELECT DISTINCT diagnosis_id, "
    + ", ".join(_u(c) for c in ("patient_id", "icd10_code", "diagnosed_on", "diagnosis_type"))
    + " FROM diagnoses_icd10)"
)
_CLEAN_MEDS = (
    "clean_meds AS (SELECT DISTINCT medication_id, "
    + ", ".join(_u(c) for c in ("patient_id", "drug_name", "dose", "start_date", "end_date"))
    + " FROM medications_log)"
)
_RANGES = (
    "ranges AS (SELECT code_range, chapter_name, regexp_extract(code_range, '^([^-]+)-([^-]+)$', 1) AS lo, "
    "regexp_extract(code_range, '^([^-]+)-([^-]+)$', 2) AS hi FROM icd10_chapters WHERE regexp_full_match(code_range, '[^-]+-[^-]+'))"
)
_BY_RANGE = (
    "by_range AS (SELECT d.*, coalesce((SELECT arg_min(g.chapter_name, g.code_range) FROM ranges g "
    "WHERE upper(substr(d.icd10_code, 1, 3)) BETWEEN g.lo AND g.hi), 'unknown') AS chapter FROM clean_diagnoses d)"
)
_DIAG_CTES = f"{_CLEAN_DIAGNOSES}, {_RANGES}, {_BY_RANGE}"


def _top15(source: str) -> str:
    return (
        f"SELECT chapter, CAST(count(DISTINCT patient_id) AS BIGINT) AS patient_count FROM {source} "
        "GROUP BY chapter ORDER BY patient_count DESC, chapter LIMIT 15"
    )


CLEAN_SITE_ALPHA_PATIENTS_SQL = f"WITH {_CLEAN_ALPHA} SELECT * FROM clean_alpha"
CLEAN_SITE_BETA_PATIENTS_SQL = f"WITH {_CLEAN_BETA} SELECT patientid, gender, birthdate, name_given, name_family FROM clean_beta"
CLEAN_LAB_RESULTS_SQL = f"WITH {_CLEAN_LABS} SELECT * FROM clean_labs"
DISTINCT_LAB_ROWS_SQL = "SELECT DISTINCT * FROM site_gamma_lab_results"
FLATTEN_BETA_NAMES_SQL = (
    "SELECT patientID, gender, birthdate, name['given'] AS name_given, name['family'] AS name_family FROM site_beta_patients"
)

# Raw columns after struct fields are split, per table, for null counting.
_FLAT_COLUMNS = {
    "site_alpha_patients": [("patient_id", "patient_id"), ("first_name", "first_name"), ("last_name", "last_name"), ("sex", "sex"), ("date_of_birth", "date_of_birth")],
    "site_beta_patients": [("patientid", "patientID"), ("gender", "gender"), ("birthdate", "birthdate"), ("name_given", "name['given']"), ("name_family", "name['family']")],
    "site_gamma_lab_results": [(c, c) for c in ("result_id", *_LAB_TEXT, "received_at", "result_comment")],
    "genomics_variants": [(c, c) for c in ("variant_id", "patient_ref", "gene", "chromosome", "position", "ref_allele", "alt_allele", "clinical_significance", "read_depth", "allele_frequency")],
    "diagnoses_icd10": [(c, c) for c in ("diagnosis_id", "patient_id", "icd10_code", "diagnosed_on", "diagnosis_type")],
    "medications_log": [(c, c) for c in ("medication_id", "patient_id", "drug_name", "dose", "start_date", "end_date")],
}

NULL_COUNTS_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, '{name}' AS column_name, CAST(count(*) FILTER (WHERE {expr} IS NULL) AS BIGINT) AS null_cells FROM {t}"
    for t in RAW_TABLES
    for name, expr in _FLAT_COLUMNS[t]
)


def _quality(t: str) -> str:
    cols = _FLAT_COLUMNS[t]
    filled = ", ".join(f"coalesce(CAST({e} AS VARCHAR), 'unknown')" for _, e in cols)
    nulls = " + ".join(f"count(*) FILTER (WHERE {e} IS NULL)" for _, e in cols)
    return (
        f"SELECT '{t}' AS dataset, CAST(count(*) AS BIGINT) AS rows_in, "
        f"CAST((SELECT count(*) FROM (SELECT DISTINCT {filled} FROM {t})) AS BIGINT) AS rows_out, "
        f"CAST({nulls} AS BIGINT) AS nulls_handled, "
        f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {filled} FROM {t})) AS BIGINT) AS duplicates_removed, "
        f"CAST(0 AS BIGINT) AS encoding_fixed FROM {t}"
    )


DATA_QUALITY_METRICS_SQL = " UNION ALL ".join(_quality(t) for t in RAW_TABLES)
QUALITY_OVERVIEW_SQL = (
    f"WITH m AS ({DATA_QUALITY_METRICS_SQL}) "
    "SELECT dataset, 'nulls_handled' AS measure, nulls_handled AS value, CAST(0 AS BIGINT) AS base FROM m "
    "UNION ALL SELECT dataset, 'duplicates_removed', duplicates_removed, nulls_handled FROM m"
)

CONFORM_PATIENT_SCHEMAS_SQL = f"WITH {_CLEAN_ALPHA}, {_CLEAN_BETA}, {_STACKED} SELECT patient_id, first_name, last_name, gender, birth_date, site FROM stacked"
UNIFY_PATIENTS_SQL = f"WITH {_MASTER_CTES} SELECT * FROM master"
SITE_OVERLAP_PATIENTS_SQL = (
    f"WITH {_CLEAN_ALPHA}, {_CLEAN_BETA} SELECT patient_id FROM clean_alpha INTERSECT SELECT patientid FROM clean_beta"
)
_AGED = f"aged AS (SELECT *, CAST(2026 - year({_date('birth_date')}) AS INTEGER) AS age FROM master)"
PATIENT_AGES_SQL = f"WITH {_MASTER_CTES}, {_AGED} SELECT patient_id, birth_date, age FROM aged"
AGE_STATISTICS_SQL = (
    f"WITH {_MASTER_CTES}, {_AGED} SELECT CAST(avg(age) AS DOUBLE) AS age_mean, CAST(min(age) AS DOUBLE) AS age_min, "
    "CAST(max(age) AS DOUBLE) AS age_max FROM aged"
)
GENDER_SPLIT_SQL = f"WITH {_MASTER_CTES} SELECT gender, CAST(count(*) AS BIGINT) AS patient_count FROM master GROUP BY gender"
SITE_DISTRIBUTION_SQL = f"WITH {_MASTER_CTES} SELECT site, CAST(count(*) AS BIGINT) AS patient_count FROM master GROUP BY site"
PATIENT_SUMMARY_SQL = (
    f"WITH {_MASTER_CTES}, {_AGED} "
    "SELECT 'age_mean' AS summary_type, 'age' AS category, CAST(avg(age) AS DOUBLE) AS value FROM aged "
    "UNION ALL SELECT 'age_min', 'age', CAST(min(age) AS DOUBLE) FROM aged "
    "UNION ALL SELECT 'age_max', 'age', CAST(max(age) AS DOUBLE) FROM aged "
    "UNION ALL SELECT 'gender_split', gender, CAST(count(*) AS DOUBLE) FROM master GROUP BY gender "
    "UNION ALL SELECT 'site_distribution', site, CAST(count(*) AS DOUBLE) FROM master GROUP BY site"
)
ANOMALY_INVALID_AGE_SQL = (
    f"WITH {_MASTER_CTES}, {_AGED} SELECT patient_id, 'invalid_age' AS anomaly_type, "
    "'Age is missing, negative, or greater than 120' AS reason FROM aged WHERE age IS NULL OR age < 0 OR age > 120"
)


def _histogram(ctes: str, values: str, groups: tuple[str, ...], count_name: str) -> str:
    g = ", ".join(groups)
    gsel = f"{g}, " if groups else ""
    using = f"USING ({g})" if groups else "ON TRUE"
    return (
        f"WITH {ctes}, v AS ({values}), "
        f"raw AS (SELECT {gsel}min(v) AS lo0, max(v) AS hi0 FROM v {'GROUP BY ' + g if groups else ''}), "
        f"b AS (SELECT {gsel}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM raw WHERE lo0 IS NOT NULL), "
        f"b2 AS (SELECT *, (hi - lo) / 20 AS w FROM b), "
        f"c AS (SELECT {gsel}least(greatest(CAST(floor((v - lo) / w) AS INTEGER) + 1, 1), 20) AS bin, count(*) AS n FROM v JOIN b2 {using} GROUP BY ALL), "
        f"grid AS (SELECT {gsel}lo, w, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM b2) "
        f"SELECT {gsel}grid.bin AS bin, lo + (grid.bin - 1) * w AS bin_low, lo + grid.bin * w AS bin_high, "
        f"CAST(coalesce(c.n, 0) AS BIGINT) AS {count_name} FROM grid LEFT JOIN c USING ({g + ', ' if groups else ''}bin)"
    )


AGE_HISTOGRAM_SQL = _histogram(
    f"{_MASTER_CTES}, {_AGED}", "SELECT CAST(age AS DOUBLE) AS v FROM aged WHERE age IS NOT NULL", (), "patient_count"
)

LAB_HISTOGRAM_SQL = (
    "WITH h AS ("
    + _histogram(_LAB_CTES, "SELECT test, value AS v FROM readings WHERE value IS NOT NULL AND test IN ('hba1c', 'creatinine')", ("test",), "reading_count")
    + ") SELECT h.test AS test_name, bin, bin_low, bin_high, reading_count, g.normal_low, g.normal_high "
    "FROM h LEFT JOIN lab_test_ranges g ON h.test = g.test_name"
)

LAB_RANGE_FLAGS_SQL = (
    f"WITH {_LAB_CTES} SELECT result_id, received_at, test AS test_name, value AS test_value, normal_low, normal_high, "
    "coalesce(value < normal_low OR value > normal_high, false) AS outside_reference_range FROM flagged"
)
LAB_TEST_STATISTICS_SQL = (
    f"WITH {_LAB_CTES} SELECT test AS test_name, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std, "
    "CAST(count(*) FILTER (WHERE value < normal_low OR value > normal_high) AS BIGINT) AS abnormal_count FROM flagged GROUP BY test"
)
_TRENDS = (
    "trends AS (SELECT test AS test_name, patient_id, "
    "arg_min_null(value, (taken_at IS NULL, taken_at, received_at, result_id)) AS first_value, "
    "arg_max_null(value, (taken_at IS NULL, taken_at, received_at, result_id)) AS last_value "
    "FROM readings WHERE test IN ('hba1c', 'creatinine') GROUP BY test, patient_id HAVING count(*) >= 2)"
)
LAB_TRENDS_SQL = (
    f"WITH {_LAB_CTES}, {_TRENDS} SELECT test_name, patient_id, first_value, last_value, "
    "CASE WHEN last_value > first_value THEN 'worsening' WHEN last_value < first_value THEN 'improving' ELSE 'stable' END AS trend FROM trends"
)
LAB_STATISTICS_SQL = (
    f"WITH {_LAB_CTES}, {_TRENDS} "
    "SELECT test AS test_name, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std, "
    "CAST(count(*) FILTER (WHERE value < normal_low OR value > normal_high) AS BIGINT) AS abnormal_count, "
    "'lab_statistics' AS metric_type, CAST(NULL AS VARCHAR) AS patient_id, CAST(NULL AS DOUBLE) AS first_value, "
    "CAST(NULL AS DOUBLE) AS last_value, CAST(NULL AS VARCHAR) AS trend FROM flagged GROUP BY test "
    "UNION ALL SELECT test_name, NULL, NULL, NULL, NULL, 'patient_trend', patient_id, first_value, last_value, "
    "CASE WHEN last_value > first_value THEN 'worsening' WHEN last_value < first_value THEN 'improving' ELSE 'stable' END FROM trends"
)
PARSED_LAB_VALUES_SQL = (
    f"SELECT test_value AS raw_value, {_num('test_value')} AS parsed_value, CAST(count(*) AS BIGINT) AS row_count "
    "FROM site_gamma_lab_results GROUP BY test_value"
)
PARSED_COLLECTION_DATES_SQL = (
    f"SELECT collection_date AS raw_date, {_ts('collection_date')} AS parsed_date, CAST(count(*) AS BIGINT) AS row_count "
    "FROM site_gamma_lab_results GROUP BY collection_date"
)
NORMALIZED_TEST_NAMES_SQL = (
    f"SELECT test_name AS raw_name, coalesce({_norm('test_name')}, 'unknown') AS test_name, "
    f"coalesce({_norm('test_name')}, 'unknown') IN (SELECT test_name FROM lab_test_ranges) AS listed, "
    "CAST(count(*) AS BIGINT) AS row_count FROM site_gamma_lab_results GROUP BY site_gamma_lab_results.test_name"
)
_HBA1C = (
    f"hba1c AS (SELECT DISTINCT coalesce(patient_ref, 'unknown') AS patient_id FROM site_gamma_lab_results "
    f"WHERE {_norm('test_name')} = 'hba1c' AND {_num('test_value')} > 7.0)"
)
HBA1C_ABOVE_THRESHOLD_PATIENTS_SQL = f"WITH {_HBA1C} SELECT patient_id FROM hba1c"
_RISK = "risk AS (SELECT patient_id FROM hba1c INTERSECT SELECT patient_id FROM kept)"
HIGH_RISK_PATIENTS_SQL = (
    f"WITH {_HBA1C}, {_VARIANT_CTES}, {_RISK} SELECT patient_id, "
    "'HbA1c above 7.0 and pathogenic/likely pathogenic genomics variant' AS risk_reason FROM risk"
)
COHORT_SUMMARY_SQL = (
    f"WITH {_HBA1C}, {_VARIANT_CTES}, {_RISK}, {_MASTER_CTES} "
    "SELECT 'High Risk' AS cohort, CAST((SELECT count(*) FROM risk) AS BIGINT) AS patient_count "
    "UNION ALL SELECT 'Other Patients', CAST((SELECT count(*) FROM master) - (SELECT count(*) FROM risk) AS BIGINT)"
)
_CRITICAL = (
    "SELECT patient_id, 'critical_lab_value' AS anomaly_type, "
    f"test || ' value ' || {_java_double('value')} || ' outside critical limits' AS reason "
    "FROM flagged WHERE value < critical_low OR value > critical_high"
)
ANOMALY_CRITICAL_LAB_SQL = f"WITH {_LAB_CTES} {_CRITICAL}"
_MED_FLAGS = (
    "SELECT patient_id, 'invalid_medication_dates' AS anomaly_type, 'Medication end_date is before start_date' AS reason "
    f"FROM clean_meds WHERE {_date('end_date')} < {_date('start_date')}"
)
ANOMALY_MEDICATION_DATES_SQL = f"WITH {_CLEAN_MEDS} {_MED_FLAGS}"


def _impossible(source: str) -> str:
    return (
        f"SELECT patient_id, 'genomics_inconsistency' AS anomaly_type, 'Invalid allele frequency or read depth' AS reason FROM {source} "
        f"WHERE {_num('allele_frequency')} < 0 OR {_num('allele_frequency')} > 1 OR {_num('read_depth')} <= 0"
    )


ANOMALY_GENOMICS_SQL = f"WITH {_VARIANT_CTES} {_impossible('kept')}"
ANOMALY_GENOMICS_UNFILTERED_SQL = (
    f"WITH {_CLEAN_VARIANTS}, u AS (SELECT patient_ref AS patient_id, allele_frequency, read_depth FROM clean_variants) {_impossible('u')}"
)
ANOMALY_FLAGS_SQL = (
    f"WITH {_MASTER_CTES}, {_AGED}, {_LAB_CTES}, {_CLEAN_MEDS}, {_VARIANT_CTES} "
    "SELECT patient_id, 'invalid_age' AS anomaly_type, 'Age is missing, negative, or greater than 120' AS reason FROM aged "
    "WHERE age IS NULL OR age < 0 OR age > 120 "
    f"UNION ALL {_CRITICAL} UNION ALL {_MED_FLAGS} UNION ALL {_impossible('kept')}"
)

FILTER_VARIANTS_SQL = f"WITH {_VARIANT_CTES} SELECT * FROM kept"
FILTERED_VARIANT_PATIENTS_SQL = f"WITH {_VARIANT_CTES} SELECT DISTINCT patient_id FROM kept"
VARIANT_SCATTER_SQL = f"WITH {_VARIANT_CTES} SELECT variant_id, allele_frequency, read_depth, clinical_significance FROM kept"
SIGNIFICANCE_LABELS_SQL = (
    f"SELECT clinical_significance AS raw_significance, coalesce({_title('clinical_significance')}, 'Unknown') AS label, "
    f"coalesce({_title('clinical_significance')}, 'Unknown') IN ('Pathogenic', 'Likely Pathogenic') AS accepted, "
    "CAST(count(*) AS BIGINT) AS row_count FROM genomics_variants GROUP BY clinical_significance"
)
TOP_VARIANT_GENES_SQL = (
    f"WITH {_VARIANT_CTES}, c AS (SELECT gene, CAST(count(*) AS BIGINT) AS variant_count FROM kept GROUP BY gene "
    "ORDER BY variant_count DESC, gene LIMIT 5) "
    "SELECT CAST(row_number() OVER (ORDER BY variant_count DESC, gene) AS INTEGER) AS rank, gene, variant_count FROM c"
)
_QUANTILES = (
    "SELECT gene, CAST(count(*) AS BIGINT) AS variant_count, avg(allele_frequency) AS mean_allele_frequency, "
    "quantile_cont(allele_frequency, 0.25) AS allele_frequency_25th, quantile_cont(allele_frequency, 0.75) AS allele_frequency_75th "
)
GENE_ALLELE_QUANTILES_SQL = f"WITH {_VARIANT_CTES} {_QUANTILES} FROM kept GROUP BY gene"
VARIANT_HOTSPOTS_SQL = (
    f"WITH {_VARIANT_CTES}, top AS (SELECT gene FROM kept GROUP BY gene ORDER BY count(*) DESC, gene LIMIT 5) "
    f"{_QUANTILES} FROM kept WHERE gene IN (SELECT gene FROM top) GROUP BY gene"
)

DIAGNOSIS_FREQUENCY_SQL = f"WITH {_DIAG_CTES} {_top15('by_range')}"
DISTINCT_PATIENTS_PER_CHAPTER_SQL = (
    f"WITH {_DIAG_CTES} SELECT chapter, CAST(count(DISTINCT patient_id) AS BIGINT) AS patient_count FROM by_range GROUP BY chapter"
)
DIAGNOSIS_BARS_SQL = (
    f"WITH {_DIAG_CTES}, t AS ({_top15('by_range')}) "
    "SELECT CAST(row_number() OVER (ORDER BY patient_count DESC, chapter) AS INTEGER) AS rank, chapter, patient_count FROM t"
)
CHAPTER_CODE_MAPPING_SQL = (
    f"WITH {_DIAG_CTES} SELECT icd10_code, any_value(chapter) AS chapter, CAST(count(*) AS BIGINT) AS row_count "
    "FROM by_range GROUP BY icd10_code"
)
DIAGNOSIS_FREQUENCY_PREFIX_SQL = (
    f"WITH {_CLEAN_DIAGNOSES}, p AS (SELECT d.*, coalesce((SELECT arg_min(x.chapter, x.prefix_order) FROM icd10_prefixes x "
    "WHERE starts_with(d.icd10_code, x.code_prefix)), 'unknown') AS chapter FROM clean_diagnoses d) "
    + _top15("p")
)
DIAGNOSIS_FREQUENCY_EXACT_SQL = (
    f"WITH {_CLEAN_DIAGNOSES}, e AS (SELECT d.patient_id, x.chapter FROM clean_diagnoses d JOIN icd10_code_chapters x "
    "ON d.icd10_code = x.icd10_code) " + _top15("e")
)
DIAGNOSIS_FREQUENCY_FALLBACK_SQL = (
    f"WITH {_CLEAN_DIAGNOSES} SELECT 'unknown' AS chapter, CAST(count(DISTINCT patient_id) AS BIGINT) AS patient_count "
    "FROM clean_diagnoses HAVING count(*) > 0"
)

_EVENTS = (
    f"{_CLEAN_LABS}, {_CLEAN_VARIANTS}, {_CLEAN_DIAGNOSES}, {_CLEAN_MEDS}, "
    "ev AS (SELECT 'site_gamma_lab_results' AS dataset, patient_ref AS patient_id FROM clean_labs "
    "UNION ALL SELECT 'genomics_variants', patient_ref FROM clean_variants "
    "UNION ALL SELECT 'diagnoses_icd10', patient_id FROM clean_diagnoses "
    "UNION ALL SELECT 'medications_log', patient_id FROM clean_meds)"
)
PATIENT_EVENT_COUNTS_SQL = (
    f"WITH {_MASTER_CTES}, {_EVENTS}, c AS (SELECT patient_id, "
    "count(*) FILTER (WHERE dataset = 'site_gamma_lab_results') AS labs, count(*) FILTER (WHERE dataset = 'genomics_variants') AS variants, "
    "count(*) FILTER (WHERE dataset = 'diagnoses_icd10') AS diagnoses, count(*) FILTER (WHERE dataset = 'medications_log') AS medications "
    "FROM ev GROUP BY patient_id) "
    "SELECT m.patient_id, CAST(coalesce(labs, 0) AS BIGINT) AS labs, CAST(coalesce(variants, 0) AS BIGINT) AS variants, "
    "CAST(coalesce(diagnoses, 0) AS BIGINT) AS diagnoses, CAST(coalesce(medications, 0) AS BIGINT) AS medications, "
    "CAST(greatest(coalesce(labs, 0), 1) * greatest(coalesce(variants, 0), 1) * greatest(coalesce(diagnoses, 0), 1) "
    "* greatest(coalesce(medications, 0), 1) AS BIGINT) AS wide_rows FROM master m LEFT JOIN c USING (patient_id)"
)
ORPHAN_EVENT_COUNTS_SQL = (
    f"WITH {_MASTER_CTES}, {_EVENTS}, names AS (SELECT unnest(['site_gamma_lab_results', 'genomics_variants', "
    "'diagnoses_icd10', 'medications_log']) AS dataset), "
    "o AS (SELECT * FROM ev WHERE patient_id NOT IN (SELECT patient_id FROM master)) "
    "SELECT n.dataset, CAST(count(o.patient_id) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT o.patient_id) AS BIGINT) AS orphan_patients "
    "FROM names n LEFT JOIN o USING (dataset) GROUP BY n.dataset"
)
PATIENT_WIDE_JOIN_SQL = (
    f"WITH {_MASTER_CTES}, {_CLEAN_LABS}, {_CLEAN_VARIANTS}, {_CLEAN_DIAGNOSES}, {_CLEAN_MEDS} "
    "SELECT m.*, l.result_id, l.test_name, l.test_value, l.unit, l.collection_date, l.reference_range_low, "
    "l.reference_range_high, l.received_at, l.result_comment, v.variant_id, v.gene, v.chromosome, v.position, v.ref_allele, "
    "v.alt_allele, v.clinical_significance, v.read_depth, v.allele_frequency, d.diagnosis_id, d.icd10_code, d.diagnosed_on, "
    "d.diagnosis_type, x.medication_id, x.drug_name, x.dose, x.start_date, x.end_date FROM master m "
    "LEFT JOIN clean_labs l ON l.patient_ref = m.patient_id LEFT JOIN clean_variants v ON v.patient_ref = m.patient_id "
    "LEFT JOIN clean_diagnoses d ON d.patient_id = m.patient_id LEFT JOIN clean_meds x ON x.patient_id = m.patient_id"
)

REFINED_LAB_RESULTS_SQL = (
    f"WITH {_CLEAN_LABS} SELECT result_id, patient_ref AS patient_id, test_name, {_num('test_value')} AS test_value, unit, "
    f"collection_date, {_num('reference_range_low')} AS reference_range_low, {_num('reference_range_high')} AS reference_range_high, "
    "received_at, result_comment FROM clean_labs"
)
CRITICAL_LAB_ALERTS_SQL = (
    f"WITH {_LAB_CTES} SELECT result_id, received_at, patient_id, 'critical_lab_value' AS anomaly_type, "
    f"test || ' value ' || {_java_double('value')} || ' outside critical limits' AS reason "
    "FROM flagged WHERE value < critical_low OR value > critical_high"
)
_CSV_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
_TOKEN_LIST = ", ".join("'" + t + "'" for t in _CSV_TOKENS)
LAB_CSV_ROUND_TRIP_SQL = (
    "SELECT result_id, "
    + ", ".join(f"CASE WHEN {c} IN ({_TOKEN_LIST}) THEN NULL ELSE {c} END AS {c}" for c in _LAB_TEXT)
    + f", received_at, CASE WHEN result_comment IN ({_TOKEN_LIST}) THEN NULL ELSE result_comment END AS result_comment FROM site_gamma_lab_results"
)
BETA_JSON_ROUND_TRIP_SQL = "SELECT patientID, name, gender, birthdate FROM site_beta_patients"
KEYED_LAB_RANGES_SQL = "SELECT test_name, unit, normal_low, normal_high, critical_low, critical_high FROM lab_test_ranges"
DATASET_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, '{t}.parquet' AS file_name, 'parquet' AS format, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(NULL AS VARCHAR) AS error FROM {t}"
    for t in (*RAW_TABLES, "lab_test_ranges", "icd10_chapters", "icd10_prefixes", "icd10_code_chapters")
)
REREGISTERED_PATIENTS_SQL = (
    f"WITH {_CLEAN_ALPHA}, {_CLEAN_BETA}, {_STACKED} SELECT site, patient_id, CAST(count(*) AS BIGINT) AS versions "
    "FROM stacked GROUP BY site, patient_id HAVING count(*) > 1"
)
LAB_ARRIVAL_DELAYS_SQL = (
    f"WITH {_CLEAN_LABS}, d AS (SELECT {_norm('test_name')} AS test_name, "
    f"(epoch_us(received_at) - epoch_us({_ts('collection_date')})) / 86400000000.0 AS delay_days "
    f"FROM clean_labs WHERE {_ts('collection_date')} IS NOT NULL) "
    "SELECT test_name, CAST(count(*) AS BIGINT) AS readings, CAST(count(*) FILTER (WHERE delay_days > 30) AS BIGINT) AS late_readings, "
    "max(delay_days) AS max_delay_days, median(delay_days) AS median_delay_days FROM d GROUP BY test_name"
)

LATEST_LAB_RESULTS_SQL = """
SELECT result_id, max(received_at) AS received_at, count(DISTINCT received_at) AS versions,
       arg_max(test_name, received_at) AS test_name
FROM (SELECT result_id, received_at, coalesce(test_name, 'unknown') AS test_name FROM site_gamma_lab_results)
GROUP BY result_id
"""

LAB_OUTLIERS_SQL = r"""
WITH r AS (
  SELECT DISTINCT result_id, received_at, lower(trim(test_name, E' \t\n\r ')) AS test_name,
         CASE WHEN regexp_full_match(trim(test_value, E' \t\n\r '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN trim(test_value, E' \t\n\r ')::DOUBLE END AS v
  FROM site_gamma_lab_results WHERE test_name IS NOT NULL),
q AS (SELECT test_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM r GROUP BY 1)
SELECT result_id, received_at, v AS test_value FROM r JOIN q USING (test_name)
WHERE test_name <> 'unknown' AND (v < q1 - 1.5 * (q3 - q1) - 1e-6 OR v > q3 + 1.5 * (q3 - q1) + 1e-6)
"""
