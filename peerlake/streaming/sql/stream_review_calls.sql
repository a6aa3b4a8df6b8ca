-- A key's calls as a word of S for Start and V for verdict.
WITH words AS (
    SELECT checked_peer, task, checking_peer, list(seq ORDER BY seq) AS seqs,
           string_agg(if(state = 'Start', 'S', 'V'), '' ORDER BY seq) AS word
    FROM (SELECT DISTINCT * FROM review_calls)
    WHERE stage = 'p2p' AND checked_peer <> checking_peer AND time_s BETWEEN 0 AND 86399
      AND state IN ('Start', 'Success', 'Failure') AND task IN (SELECT title FROM tasks)
      AND checked_peer IN (SELECT nickname FROM peers)
      AND checking_peer IN (SELECT nickname FROM peers)
    GROUP BY ALL)
SELECT checked_peer, task, checking_peer,
       len(regexp_extract_all(word, 'S+')) AS opened,
       len(regexp_extract_all(word, 'SV')) AS closed,
       len(word) - opened - closed AS rejected,
       seqs[len(rtrim(word, 'S')) + 1] AS open_seq
FROM words
