-- Open counts ranked per feed, largest first, ties by class name.
SELECT *, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY n DESC, class) AS INT) AS rank
FROM (SELECT feed_id, CASE WHEN status = 'e - no transitable por conflictos sociales' THEN 'conflicto' ELSE 'no_conflicto' END AS class,
             count(*) AS n
      FROM ({archive_history}) WHERE ended_at IS NULL GROUP BY ALL)
