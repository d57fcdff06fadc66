SELECT DISTINCT ON (sboeid) *
FROM (SELECT *, count(*) OVER (PARTITION BY sboeid) AS records FROM (SELECT DISTINCT * FROM voters))
ORDER BY status IS NOT DISTINCT FROM 'ACTIVE' DESC, regdate DESC NULLS LAST, countyvrnumber DESC NULLS LAST,
    COLUMNS(*) DESC NULLS LAST
