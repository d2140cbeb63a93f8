SELECT series AS model_name, baseline_count, current_count, psi, drift_status
FROM stability WHERE kind = 'model' AND batch = 'current'
