SELECT encounter_id,
    if(metformin = 'No', 0, 1) AS metformin_prescribed,
    if(metformin IN ('Up', 'Down'), 1, 0) AS metformin_changed,
    if(repaglinide = 'No', 0, 1) AS repaglinide_prescribed,
    if(repaglinide IN ('Up', 'Down'), 1, 0) AS repaglinide_changed,
    if(nateglinide = 'No', 0, 1) AS nateglinide_prescribed,
    if(nateglinide IN ('Up', 'Down'), 1, 0) AS nateglinide_changed,
    if(chlorpropamide = 'No', 0, 1) AS chlorpropamide_prescribed,
    if(chlorpropamide IN ('Up', 'Down'), 1, 0) AS chlorpropamide_changed,
    if(glimepiride = 'No', 0, 1) AS glimepiride_prescribed,
    if(glimepiride IN ('Up', 'Down'), 1, 0) AS glimepiride_changed,
    if(acetohexamide = 'No', 0, 1) AS acetohexamide_prescribed,
    if(acetohexamide IN ('Up', 'Down'), 1, 0) AS acetohexamide_changed,
    if(glipizide = 'No', 0, 1) AS glipizide_prescribed,
    if(glipizide IN ('Up', 'Down'), 1, 0) AS glipizide_changed,
    if(glyburide = 'No', 0, 1) AS glyburide_prescribed,
    if(glyburide IN ('Up', 'Down'), 1, 0) AS glyburide_changed,
    if(tolbutamide = 'No', 0, 1) AS tolbutamide_prescribed,
    if(tolbutamide IN ('Up', 'Down'), 1, 0) AS tolbutamide_changed,
    if(pioglitazone = 'No', 0, 1) AS pioglitazone_prescribed,
    if(pioglitazone IN ('Up', 'Down'), 1, 0) AS pioglitazone_changed,
    if(rosiglitazone = 'No', 0, 1) AS rosiglitazone_prescribed,
    if(rosiglitazone IN ('Up', 'Down'), 1, 0) AS rosiglitazone_changed,
    if(acarbose = 'No', 0, 1) AS acarbose_prescribed,
    if(acarbose IN ('Up', 'Down'), 1, 0) AS acarbose_changed,
    if(miglitol = 'No', 0, 1) AS miglitol_prescribed,
    if(miglitol IN ('Up', 'Down'), 1, 0) AS miglitol_changed,
    if(troglitazone = 'No', 0, 1) AS troglitazone_prescribed,
    if(troglitazone IN ('Up', 'Down'), 1, 0) AS troglitazone_changed,
    if(tolazamide = 'No', 0, 1) AS tolazamide_prescribed,
    if(tolazamide IN ('Up', 'Down'), 1, 0) AS tolazamide_changed,
    if(examide = 'No', 0, 1) AS examide_prescribed,
    if(examide IN ('Up', 'Down'), 1, 0) AS examide_changed,
    if(citoglipton = 'No', 0, 1) AS citoglipton_prescribed,
    if(citoglipton IN ('Up', 'Down'), 1, 0) AS citoglipton_changed,
    if(insulin = 'No', 0, 1) AS insulin_prescribed,
    if(insulin IN ('Up', 'Down'), 1, 0) AS insulin_changed,
    if(glyburide_metformin = 'No', 0, 1) AS glyburide_metformin_prescribed,
    if(glyburide_metformin IN ('Up', 'Down'), 1, 0) AS glyburide_metformin_changed,
    if(glipizide_metformin = 'No', 0, 1) AS glipizide_metformin_prescribed,
    if(glipizide_metformin IN ('Up', 'Down'), 1, 0) AS glipizide_metformin_changed,
    if(glimepiride_pioglitazone = 'No', 0, 1) AS glimepiride_pioglitazone_prescribed,
    if(glimepiride_pioglitazone IN ('Up', 'Down'), 1, 0) AS glimepiride_pioglitazone_changed,
    if(metformin_rosiglitazone = 'No', 0, 1) AS metformin_rosiglitazone_prescribed,
    if(metformin_rosiglitazone IN ('Up', 'Down'), 1, 0) AS metformin_rosiglitazone_changed,
    if(metformin_pioglitazone = 'No', 0, 1) AS metformin_pioglitazone_prescribed,
    if(metformin_pioglitazone IN ('Up', 'Down'), 1, 0) AS metformin_pioglitazone_changed,
    num_active_diabetes_meds, num_diabetes_med_changes, has_medication_change, on_insulin, insulin_dosage_change
FROM cohort
