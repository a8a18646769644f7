SELECT usuario_id, e.id AS empresa_id, nome_empresa, cargo, departamento, u.* EXCLUDE (id)
FROM empresas e JOIN usuarios u ON u.id = e.usuario_id
