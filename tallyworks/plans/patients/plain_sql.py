"""DuckDB SQL equivalents of the patient jobs, run against a view named `covid_patients`."""

from tallyworks.sources.raw import get_declared_types

_REPORTS = """
WITH reports AS (
    SELECT * REPLACE (lower(rtrim(region, ' ')) AS region),
           rtrim(recovered, ' ') ILIKE 'no' AS died, rtrim(icu_admission, ' ') ILIKE 'yes' AS in_icu
    FROM covid_patients),
happenings AS (
    SELECT * FROM (
        SELECT region, 'infection' AS kind, date_of_infection AS day FROM reports
        UNION ALL SELECT region, 'reinfection', date_of_reinfection FROM reports
        UNION ALL SELECT region, 'admission', hospital_admission_date FROM reports
        UNION ALL SELECT region, 'death', coalesce(date_of_reinfection, date_of_infection)
                  FROM reports WHERE died)
    WHERE day IS NOT NULL)"""

REPORTED_DEATHS = """
SELECT *, coalesce(date_of_reinfection, date_of_infection) AS death_date
FROM covid_patients WHERE rtrim(recovered, ' ') ILIKE 'no'
"""

HOSPITALIZATIONS = (
    "SELECT * FROM covid_patients WHERE hospital_admission_date IS NOT NULL"
)

LATEST_CASE_REPORTS = f"""
SELECT * REPLACE ((sum(report_count) OVER person)::BIGINT AS report_count)
FROM (SELECT *, count(*) AS report_count FROM covid_patients GROUP BY ALL) r
WINDOW person AS (PARTITION BY patient_id, if(patient_id IS NULL, r, NULL))
QUALIFY row_number() OVER (person ORDER BY
    coalesce(lower(rtrim(recovered, ' ')) IN ('yes', 'no'), false) DESC,
    greatest(date_of_infection, hospital_admission_date, hospital_discharge_date, date_of_recovery,
             date_of_reinfection) DESC NULLS LAST,
    {", ".join(f"{column} DESC NULLS LAST" for column in get_declared_types("covid_patients"))}) = 1
"""

PATIENT_EVENT_FACTS = f"""
WITH kept AS ({LATEST_CASE_REPORTS})
SELECT patient_id, event_type, event_date, strftime(event_date, '%Y%m%d')::INTEGER AS date_key,
       lower(rtrim(region, ' ')) AS region
FROM (SELECT *, 'infection' AS event_type, date_of_infection AS event_date FROM kept
      UNION ALL SELECT *, 'reinfection', date_of_reinfection FROM kept WHERE date_of_reinfection IS NOT NULL
      UNION ALL SELECT *, 'admission', hospital_admission_date FROM kept WHERE hospital_admission_date IS NOT NULL
      UNION ALL SELECT *, 'death', coalesce(date_of_reinfection, date_of_infection)
                FROM kept WHERE rtrim(recovered, ' ') ILIKE 'no')
"""

_CONFLICTS = {
    "hospitalized_without_date": "rtrim(hospitalized, ' ') ILIKE 'yes' AND hospital_admission_date IS NULL",
    "admission_without_flag": "rtrim(hospitalized, ' ') ILIKE 'no' AND hospital_admission_date IS NOT NULL",
    "discharge_before_admission": "hospital_discharge_date < hospital_admission_date",
    "admission_before_infection": "hospital_admission_date < date_of_infection",
    "reinfection_before_infection": "date_of_reinfection < date_of_infection",
    "reinfection_without_flag": "rtrim(reinfection, ' ') ILIKE 'no' AND date_of_reinfection IS NOT NULL",
    "death_with_recovery_date": "rtrim(recovered, ' ') ILIKE 'no' AND date_of_recovery IS NOT NULL",
}

PATIENT_RECORD_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT patient_id, '{name}' AS conflict, count(*) AS report_count
    FROM covid_patients WHERE {condition} GROUP BY patient_id"""
    for name, condition in _CONFLICTS.items()
)

COVID_DAILY_TREND = f"""{_REPORTS},
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM happenings),
daily AS (
    SELECT day AS date_value, count(*) FILTER (kind = 'infection') AS infections,
           count(*) FILTER (kind = 'reinfection') AS reinfections,
           count(*) FILTER (kind = 'admission') AS admissions, count(*) FILTER (kind = 'death') AS deaths
    FROM days LEFT JOIN happenings USING (day) GROUP BY day)
SELECT *, sum(infections) OVER (ORDER BY date_value RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS infections_7d,
       (sum(deaths) OVER (ORDER BY date_value))::BIGINT AS deaths_to_date
FROM daily
"""

COVID_WEEKLY_COUNTS = f"""{_REPORTS}
SELECT region, day - dayofweek(day)::INTEGER AS week_start, count(*) FILTER (kind = 'infection') AS infections,
       count(*) FILTER (kind = 'admission') AS admissions, count(*) FILTER (kind = 'death') AS deaths
FROM happenings WHERE kind <> 'reinfection' GROUP BY ALL
"""

COVID_STRAIN_SHARES = """
WITH counted AS (
    SELECT date_trunc('month', date_of_infection)::DATE AS month_start,
           lower(rtrim(covid_strain, ' ')) AS strain, count(*) AS cases
    FROM covid_patients WHERE date_of_infection IS NOT NULL GROUP BY ALL)
SELECT *, cases / sum(cases) OVER (PARTITION BY month_start) AS share,
       strain IS NOT NULL
           AND rank() OVER (PARTITION BY month_start, strain IS NULL ORDER BY cases DESC) = 1 AS is_leading
FROM counted
"""

HOSPITAL_OCCUPANCY_DAILY = f"""{_REPORTS},
stays AS (
    SELECT region, in_icu, hospital_admission_date AS first_day,
           CASE WHEN hospital_discharge_date >= first_day THEN hospital_discharge_date
                ELSE first_day END AS last_day
    FROM reports WHERE hospital_admission_date IS NOT NULL)
SELECT region, date_value, count(*) AS occupied, count(*) FILTER (date_value = first_day) AS admitted,
       count(*) FILTER (in_icu) AS icu_occupied
FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date_value FROM stays)
GROUP BY ALL
"""

_KPIS = """
    count(*) AS cases, count(DISTINCT patient_id) AS patients, count(hospital_admission_date) AS admissions,
    count(*) FILTER (in_icu) AS icu_cases, count(*) FILTER (died) AS deaths,
    admissions / nullif(cases, 0) AS admission_rate, deaths / nullif(cases, 0) AS death_rate"""

COVID_REGION_KPIS = f"""{_REPORTS}
SELECT false AS is_total, region, {_KPIS} FROM reports GROUP BY region
UNION ALL SELECT true, NULL, {_KPIS} FROM reports
"""

_AGE_BAND = """CASE WHEN age < 0 OR age > 120 THEN NULL WHEN age >= 90 THEN '90+'
                    ELSE (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END"""
_TEXT_ATTRIBUTES = "gender preexisting_condition covid_strain severity vaccination_status smoking_status"
_GROUPINGS = {
    name: f"lower(rtrim({name}, ' '))" for name in _TEXT_ATTRIBUTES.split()
} | {"age_band": _AGE_BAND}

COVID_OUTCOMES_BY_GROUP = _REPORTS + " UNION ALL ".join(f"""
    SELECT '{attribute}' AS attribute, {value} AS group_value, count(*) AS cases,
           count(hospital_admission_date) AS admissions, count(*) FILTER (died) AS deaths,
           deaths / cases AS death_rate
    FROM reports GROUP BY group_value""" for attribute, value in _GROUPINGS.items())

COVID_SYMPTOM_OUTCOMES = f"""{_REPORTS},
mentions AS (
    SELECT *, unnest(list_distinct([lower(trim(entry, ' ')) FOR entry IN split(symptoms, ',')])) AS symptom
    FROM reports)
SELECT symptom, count(*) AS cases, count(hospital_admission_date) AS admissions,
       count(*) FILTER (died) AS deaths, deaths / cases AS death_rate
FROM mentions WHERE symptom <> '' GROUP BY symptom
"""
