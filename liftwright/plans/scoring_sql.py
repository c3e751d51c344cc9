"""DuckDB reference query for the segment-level uplift baseline."""

TWO_MODEL_SEGMENT_RATES = """
WITH segments AS (
    SELECT client_id, CASE WHEN gender IN ('M', 'F', 'U') THEN gender ELSE 'other' END AS gender_group,
           floor(coalesce(age, 0) / 10) AS decade
    FROM cardholders
), rates AS (
    SELECT gender_group, decade,
           avg(target) FILTER (treatment_flg = 1) AS treated, avg(target) FILTER (treatment_flg = 0) AS control
    FROM uplift_train JOIN segments USING (client_id)
    GROUP BY gender_group, decade
), scored AS (
    SELECT client_id,
           coalesce(treated, (SELECT avg(target) FROM uplift_train WHERE treatment_flg = 1)) AS p_treated,
           coalesce(control, (SELECT avg(target) FROM uplift_train WHERE treatment_flg = 0)) AS p_control
    FROM uplift_test JOIN segments USING (client_id) LEFT JOIN rates USING (gender_group, decade)
)
SELECT *, p_treated - p_control AS uplift FROM scored
"""
