SELECT * EXCLUDE (row_id) FROM $labelled
