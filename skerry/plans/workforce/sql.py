"""The workforce reports in DuckDB SQL over the five employee tables."""

_TABLES = ("departments", "employees", "dept_emp", "dept_manager", "salaries")

_WITH_CURRENT = """
WITH members AS (SELECT * FROM dept_emp WHERE to_date = DATE '9999-01-01'),
posts AS (SELECT * FROM dept_manager WHERE to_date = DATE '9999-01-01'),
pay AS (SELECT emp_no, salary FROM salaries WHERE to_date = DATE '9999-01-01')
"""

# Truncate the mean to three decimal places with integer arithmetic so that rounding to two is exact.
_MEAN_SALARY = """
CAST(round(CAST(sum(salary) * 1000 // nullif(count(salary), 0) AS DECIMAL(18, 0)) * 0.001, 2) AS DECIMAL(14, 2))
"""

CATALOG = " UNION ALL ".join(f"""
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS column_no,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
           (SELECT count(*) FROM {table}) AS table_rows
    FROM information_schema.columns WHERE table_name = '{table}'
    """ for table in _TABLES)

HEADCOUNT_BY_DEPARTMENT = f"""{_WITH_CURRENT}
SELECT dept_name, count(*) AS employee_count FROM members JOIN departments USING (dept_no) GROUP BY 1 ORDER BY 2 DESC
"""

SALARY_BY_DEPARTMENT = f"""{_WITH_CURRENT}
SELECT dept_name, {_MEAN_SALARY} AS avg_salary
FROM members JOIN pay USING (emp_no) JOIN departments USING (dept_no) GROUP BY 1 ORDER BY 2 DESC NULLS LAST
"""

CURRENT_MANAGERS = f"""{_WITH_CURRENT}
SELECT emp_no, first_name || ' ' || last_name AS manager_name, dept_name, salary AS current_salary,
       from_date AS manager_since, CAST(2016 - year(from_date) AS INTEGER) AS years_as_manager
FROM posts JOIN pay USING (emp_no) JOIN employees USING (emp_no) JOIN departments USING (dept_no)
ORDER BY dept_name NULLS FIRST
"""

GENDER_SHARE = """
SELECT gender, count(*) AS employee_count, 100 * count(*) / (SELECT count(*) FROM employees) AS pct
FROM employees GROUP BY 1
"""

HIRES_BY_YEAR = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, count(*) AS hires FROM employees GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

FIRST_HIRING_YEARS = f"SELECT * FROM ({HIRES_BY_YEAR}) WHERE hire_year IS NOT NULL ORDER BY hire_year LIMIT 10"

SALARY_STATS = f"""{_WITH_CURRENT}
SELECT count(*) AS employee_count, min(salary) AS min_salary, max(salary) AS max_salary, {_MEAN_SALARY} AS avg_salary,
       CAST(stddev_pop(salary) AS DECIMAL(14, 2)) AS stddev_salary,
       CAST(avg(salary) - stddev_pop(salary) AS DECIMAL(14, 2)) AS lower_bound,
       CAST(avg(salary) + stddev_pop(salary) AS DECIMAL(14, 2)) AS upper_bound
FROM pay
"""

SALARY_HISTOGRAM = f"""{_WITH_CURRENT},
halves AS (
  SELECT 2 * CAST(min(salary) AS BIGINT) - CAST(min(salary) = max(salary) AS INTEGER) AS low,
         2 * CAST(max(salary) AS BIGINT) + CAST(min(salary) = max(salary) AS INTEGER) - low AS span
  FROM pay HAVING count(salary) > 0),
bins AS (SELECT *, CAST(unnest(range(50)) AS INTEGER) AS bin_no FROM halves)
SELECT bin_no, (low + bin_no * span / 50) / 2 AS bin_start, (low + (bin_no + 1) * span / 50) / 2 AS bin_end,
       (SELECT count(*) FROM pay
        WHERE 100 * CAST(salary AS BIGINT) >= 50 * low + bin_no * span
          AND (100 * CAST(salary AS BIGINT) < 50 * low + (bin_no + 1) * span OR bin_no = 49)) AS n
FROM bins ORDER BY bin_no
"""

SALARY_PROFILE = f"""{_WITH_CURRENT}
SELECT count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM (SELECT CAST(salary AS DOUBLE) AS value FROM pay)
"""

_REPORT_SECTIONS = [
    ("employees", "'total'", "count(*)", "employees"),
    ("gender", "gender", "employee_count", f"({GENDER_SHARE})"),
    ("hires", "hire_year", "hires", f"({HIRES_BY_YEAR})"),
    ("headcount", "dept_name", "employee_count", f"({HEADCOUNT_BY_DEPARTMENT})"),
    ("avg_salary", "dept_name", "avg_salary", f"({SALARY_BY_DEPARTMENT})"),
    ("managers", "dept_name", "count(*)", f"({CURRENT_MANAGERS}) GROUP BY dept_name"),
    ("salary", "'rows'", "employee_count", f"({SALARY_STATS})"),
    ("salary", "'min'", "min_salary", f"({SALARY_STATS})"),
    ("salary", "'max'", "max_salary", f"({SALARY_STATS})"),
    ("salary", "'mean'", "avg_salary", f"({SALARY_STATS})"),
    ("salary", "'stddev'", "stddev_salary", f"({SALARY_STATS})"),
]

REPORT_METRICS = " UNION ALL ".join(
    f"SELECT '{section}' AS section, CAST({item} AS VARCHAR) AS item, CAST({metric} AS DECIMAL(20, 2)) AS figure "
    f"FROM {source}"
    for section, item, metric, source in _REPORT_SECTIONS
)
