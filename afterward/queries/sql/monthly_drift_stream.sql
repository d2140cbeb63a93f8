SELECT try_cast(batch AS DATE) AS month_start, series AS feature_name, current_count, psi, drift_status
FROM stability WHERE batch NOT IN ('baseline', 'current')
