SELECT * FROM application_record_gcp ANTI JOIN application_record_local USING (id) WHERE id IS NOT NULL
