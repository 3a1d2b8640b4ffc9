SELECT nullif(trim(COLUMNS(['app_id', 'app_category'])), '') FROM app_category
