with usable as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings
    where embedding is not null and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), scored as (
    select asking.vec_id as query_id, found.vec_id,
        coalesce(list_sum(list_transform(list_zip(asking.vector, found.vector), lambda pair: pair[1] * pair[2])), 0)::bigint as score
    from usable asking join usable found on asking.vec_id != found.vec_id
    where asking.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored
qualify rank <= 5
