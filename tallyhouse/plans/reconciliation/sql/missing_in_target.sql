SELECT * FROM application_record_local ANTI JOIN application_record_gcp USING (id) WHERE id IS NOT NULL
