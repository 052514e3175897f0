-- uses: attacker_features score_attackers_saved_model
WITH members AS (
    SELECT f.*, s.cluster_group, a.cluster_group AS previous_group,
           coalesce(a.country, 'Unknown') AS home,
           count(*) OVER (PARTITION BY s.cluster_group, home) AS compatriots
    FROM score_attackers_saved_model s
    JOIN attackers a USING (ip_id)
    JOIN attacker_features f USING (ip_id)
    WHERE scored
)
SELECT cluster_group, count(*) AS attackers,
       count(*) FILTER (previous_group IS DISTINCT FROM cluster_group) AS moved_in,
       median(COLUMNS('total_.*|success_rate|attack_frequency|night_activity_ratio')::DOUBLE)
           AS 'median_\0',
       first(home ORDER BY compatriots DESC, home) AS top_country
FROM members
GROUP BY cluster_group
