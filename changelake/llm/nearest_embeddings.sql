with vectors as (
    select vec_id, [floor(64 * x::double) for x in embedding] as vector
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
), scores as (
    select asker.vec_id as query_id, other.vec_id, list_dot_product(asker.vector, other.vector)::bigint as score
    from vectors asker join vectors other on asker.vec_id <> other.vec_id
    where asker.vec_id % 20 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scores
qualify rank <= 20
