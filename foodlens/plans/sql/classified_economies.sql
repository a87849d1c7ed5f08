SELECT row_no, code, income_group FROM income_groups WHERE income_group IS NOT NULL
