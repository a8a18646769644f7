-- Company rows with their stored user. Only ASCII letters are folded, and only those that the keywords use.
staff AS (
    SELECT e.*, u.nome, u.idade, u.genero,
           translate(departamento, 'TECHINGR', 'techingr') AS folded,
           regexp_matches(folded, 'tech|it|engineering') AS in_it
    FROM empresas e JOIN usuarios u ON u.id = e.usuario_id
)
