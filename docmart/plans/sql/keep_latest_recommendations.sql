-- The lists that no later list for the same user supersedes.
SELECT * FROM recommendation_docs r
WHERE NOT EXISTS (
    FROM recommendation_docs later WHERE later.user_id = r.user_id AND later.last_updated > r.last_updated
)
