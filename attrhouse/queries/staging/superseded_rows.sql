SELECT source_id, loser.arrival_seq, id, winner.arrival_seq AS winner_seq,
    loser.texts IS DISTINCT FROM winner.texts AS values_differ,
    coalesce(loser.row_update_dtime > winner.row_update_dtime, false) AS newer_than_winner
FROM accepted AS loser JOIN winners AS winner USING (source_id, id, period)
WHERE loser.arrival_seq <> winner.arrival_seq
