-- Every pair of same-id rows, every row whose id the other side lacks, and the findings among them.
pairs AS (
    SELECT l.id, l, g, l IS DISTINCT FROM g AS rows_differ,
           coalesce(l.code_gender <> g.code_gender OR l.amt_income_total <> g.amt_income_total
                    OR l.days_birth <> g.days_birth OR l.flag_own_car <> g.flag_own_car
                    OR l.flag_own_realty <> g.flag_own_realty
                    OR coalesce(l.occupation_type, '') <> coalesce(g.occupation_type, ''), false) AS columns_differ
    FROM application_record_local l JOIN application_record_gcp g ON l.id = g.id
),
only_local AS (FROM application_record_local ANTI JOIN application_record_gcp USING (id) WHERE id IS NOT NULL),
only_gcp AS (FROM application_record_gcp ANTI JOIN application_record_local USING (id) WHERE id IS NOT NULL),
findings AS (
    SELECT 'DIVERGENCIA_VALORES' AS tipo_inconsistencia, id AS id_registro, l, g, columns_differ AS column_wise,
           'possui valores divergentes entre local e GCP' AS wording
    FROM pairs WHERE rows_differ
    UNION ALL SELECT 'AUSENTE_GCP', id, l, NULL, true, 'existe no local mas não foi encontrado no GCP' FROM only_local l
    UNION ALL SELECT 'AUSENTE_LOCAL', id, NULL, g, true, 'existe no GCP mas não foi encontrado no local' FROM only_gcp g
)
