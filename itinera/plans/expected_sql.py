"""DuckDB SQL that states what the jobs return, for checking them.

Each constant is a complete query over the input tables registered as views
under their own names (``tour_page_views``, ``tour_page_views_legacy``,
``destination_page_views``, ``tour_content_embeddings``). The parameters are
the production defaults: dates 2024-03-01 to 2024-04-30, 500 distinct visitors
per tour, 20 tokens per narrative, 768 values per content vector. The shared
pieces are common table expressions joined into each query. Narratives sort
their events by timestamp (NULL first), then token and the event fields, the
same order the Spark job uses.
"""

from __future__ import annotations

START_DATE = "2024-03-01"
END_DATE = "2024-04-30"
MIN_VISITORS = 500
MIN_NARRATIVE = 20
CONTENT_DIM = 768

_IN_RANGE = f"\"date\" BETWEEN DATE '{START_DATE}' AND DATE '{END_DATE}'"

# Flat tour clicks from both layouts; the legacy one has no platform or locale.
CLICKS_CTE = f"""
clicks AS (
    SELECT event_properties."timestamp" AS "timestamp", header.platform AS platform,
           "user".visitor_id AS visitor_id, "user".session_id AS session_id,
           "user".locale_code AS locale_code, "date", event_name, tour_id,
           CAST(NULL AS VARCHAR) AS location_type, CAST(NULL AS BIGINT) AS location_id
    FROM tour_page_views WHERE {_IN_RANGE} AND tour_id > 0
    UNION ALL
    SELECT event_properties."timestamp", CAST(NULL AS VARCHAR), "user".visitor_id, "user".session_id,
           CAST(NULL AS VARCHAR), "date", event_name, tour_id, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT)
    FROM tour_page_views_legacy WHERE {_IN_RANGE} AND tour_id > 0
)"""

DESTINATION_CLICKS_CTE = f"""
destination_clicks AS (
    SELECT event_properties."timestamp" AS "timestamp", header.platform AS platform,
           "user".visitor_id AS visitor_id, "user".session_id AS session_id,
           "user".locale_code AS locale_code, "date", event_name, CAST(NULL AS BIGINT) AS tour_id,
           location_type, location_id
    FROM destination_page_views
    WHERE {_IN_RANGE} AND location_type IS NOT NULL AND location_id IS NOT NULL
)"""

COUNTS_CTE = f"""
counts AS (
    SELECT tour_id, COUNT(DISTINCT visitor_id) AS n_visitors, COUNT(*) AS n_views
    FROM clicks GROUP BY tour_id
),
popular_clicks AS (
    SELECT c.*, p.n_visitors FROM clicks c
    JOIN (SELECT tour_id, n_visitors FROM counts WHERE n_visitors >= {MIN_VISITORS}) p USING (tour_id)
)"""

VOCABULARY_CTE = f"""
vocabulary AS (
    SELECT 't' || CAST(tour_id AS VARCHAR) AS tour_token, tour_id,
           CAST(ROW_NUMBER() OVER (ORDER BY tour_id) AS INTEGER) AS tour_index
    FROM counts WHERE n_visitors >= {MIN_VISITORS}
)"""

_TOKEN = """CASE WHEN event_name = 'ActivityDetailPageRequest' THEN 't' || CAST(tour_id AS VARCHAR)
         WHEN event_name = 'DestinationPageRequest' THEN lower(location_type) || ';l' || CAST(location_id AS VARCHAR)
    END"""

_ORDER = '"timestamp" ASC NULLS FIRST, token ASC NULLS FIRST, tour_id ASC NULLS FIRST, location_id ASC NULLS FIRST, location_type ASC NULLS FIRST, event_name ASC NULLS FIRST'


def _narratives_cte(name: str, source: str) -> str:
    return f"""
{name}_tokens AS (SELECT *, {_TOKEN} AS token FROM {source}),
{name} AS (
    SELECT platform, locale_code, visitor_id, session_id,
           list({{'tour_id': tour_id, 'location_id': location_id, 'location_type': location_type,
                  'event_name': event_name}} ORDER BY {_ORDER}) AS events,
           coalesce(list(token ORDER BY {_ORDER}) FILTER (WHERE token IS NOT NULL), []) AS narrative
    FROM {name}_tokens GROUP BY platform, locale_code, visitor_id, session_id
    HAVING COUNT(token) >= {MIN_NARRATIVE}
)"""


NARRATIVES_CTE = _narratives_cte("narratives", "popular_clicks")

# Content vector of a tour: latest usable row; different vectors at that time mean none.
CONTENT_CTE = f"""
usable AS (
    SELECT DISTINCT tour_id, description_embeddings, model_version, computed_at
    FROM tour_content_embeddings
    WHERE description_embeddings IS NOT NULL AND len(description_embeddings) = {CONTENT_DIM}
      AND list_count(description_embeddings) = {CONTENT_DIM}
),
latest AS (
    SELECT * FROM usable
    QUALIFY computed_at = max(computed_at) OVER (PARTITION BY tour_id)
),
content AS (
    SELECT tour_id, any_value(description_embeddings) AS description_embeddings,
           min(model_version) AS model_version, max(computed_at) AS computed_at
    FROM latest GROUP BY tour_id
    HAVING COUNT(DISTINCT description_embeddings) = 1
)"""

SCAN_MERGED_TOUR_VIEWS_SQL = """
SELECT event_id, event_properties, header, "user", "date", event_name, tour_id FROM tour_page_views
UNION ALL
SELECT event_id, event_properties, CAST(NULL AS STRUCT(platform VARCHAR)),
       CASE WHEN "user" IS NOT NULL THEN
           {'visitor_id': "user".visitor_id, 'session_id': "user".session_id, 'locale_code': CAST(NULL AS VARCHAR)}
       END,
       "date", event_name, tour_id
FROM tour_page_views_legacy
"""

LOAD_TOUR_CLICKS_SQL = f"WITH {CLICKS_CTE} SELECT * FROM clicks"

LOAD_MIXED_CLICKS_SQL = f"WITH {CLICKS_CTE}, {DESTINATION_CLICKS_CTE} SELECT * FROM clicks UNION ALL SELECT * FROM destination_clicks"

TOUR_VISITOR_COUNTS_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}
SELECT tour_id, n_visitors, n_views, n_visitors >= {MIN_VISITORS} AS is_popular FROM counts"""

POPULAR_TOUR_CLICKS_SQL = f"WITH {CLICKS_CTE}, {COUNTS_CTE} SELECT * FROM popular_clicks"

BUILD_VOCABULARY_SQL = f"WITH {CLICKS_CTE}, {COUNTS_CTE}, {VOCABULARY_CTE} SELECT tour_token, tour_index FROM vocabulary"

COMPUTE_NARRATIVES_SQL = f"WITH {CLICKS_CTE}, {COUNTS_CTE}, {NARRATIVES_CTE} SELECT * FROM narratives"

COMPUTE_MIXED_NARRATIVES_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {DESTINATION_CLICKS_CTE},
mixed AS (
    SELECT "timestamp", platform, visitor_id, session_id, locale_code, "date", event_name, tour_id,
           location_type, location_id FROM popular_clicks
    UNION ALL SELECT * FROM destination_clicks
), {_narratives_cte("mixed_narratives", "mixed")}
SELECT * FROM mixed_narratives"""

EVENT_TOKENS_SQL = f"""
WITH tour_rows AS (
    SELECT event_id, event_name, tour_id, CAST(NULL AS VARCHAR) AS location_type, CAST(NULL AS BIGINT) AS location_id
    FROM tour_page_views WHERE {_IN_RANGE} AND tour_id > 0
    UNION ALL
    SELECT event_id, event_name, tour_id, NULL, NULL
    FROM tour_page_views_legacy WHERE {_IN_RANGE} AND tour_id > 0
    UNION ALL
    SELECT event_id, event_name, NULL, location_type, location_id
    FROM destination_page_views
    WHERE {_IN_RANGE} AND location_type IS NOT NULL AND location_id IS NOT NULL
)
SELECT *, {_TOKEN} AS token FROM tour_rows"""

VALIDATE_EVENT_PAYLOADS_SQL = """
SELECT 'tour_page_views' AS source, event_id, event_name, "date", 'null_tour_id' AS reason
FROM tour_page_views WHERE tour_id IS NULL
UNION ALL
SELECT 'tour_page_views_legacy', event_id, event_name, "date", 'null_tour_id'
FROM tour_page_views_legacy WHERE tour_id IS NULL
UNION ALL
SELECT 'destination_page_views', event_id, event_name, "date",
       CASE WHEN location_type IS NULL THEN 'null_location_type' ELSE 'null_location_id' END
FROM destination_page_views WHERE location_type IS NULL OR location_id IS NULL
"""

W2V_VOCABULARY_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {NARRATIVES_CTE}
SELECT word, COUNT(*) AS n_occurrences
FROM (SELECT unnest(narrative) AS word FROM narratives)
GROUP BY word HAVING COUNT(*) >= 20"""

NARRATIVE_INDEX_SEQUENCES_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {NARRATIVES_CTE}, {VOCABULARY_CTE},
exploded AS (
    SELECT platform, locale_code, visitor_id, session_id, unnest(narrative) AS token,
           unnest(range(len(narrative))) AS pos
    FROM narratives
)
SELECT platform, locale_code, visitor_id, session_id, list(v.tour_index ORDER BY pos) AS indices
FROM exploded e JOIN vocabulary v ON v.tour_token = e.token
GROUP BY platform, locale_code, visitor_id, session_id"""

SESSION_MULTI_HOT_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {NARRATIVES_CTE}, {VOCABULARY_CTE},
exploded AS (
    SELECT platform, locale_code, visitor_id, session_id, unnest(narrative) AS token FROM narratives
)
SELECT platform, locale_code, visitor_id, session_id,
       list(DISTINCT v.tour_index ORDER BY v.tour_index) AS item_indices,
       CAST((SELECT COUNT(*) FROM vocabulary) + 1 AS INTEGER) AS width
FROM exploded e JOIN vocabulary v ON v.tour_token = e.token
GROUP BY platform, locale_code, visitor_id, session_id"""

MIXED_NARRATIVE_INDEX_SEQUENCES_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {DESTINATION_CLICKS_CTE}, {VOCABULARY_CTE},
mixed AS (
    SELECT "timestamp", platform, visitor_id, session_id, locale_code, "date", event_name, tour_id,
           location_type, location_id FROM popular_clicks
    UNION ALL SELECT * FROM destination_clicks
), {_narratives_cte("mixed_narratives", "mixed")},
exploded AS (
    SELECT platform, locale_code, visitor_id, session_id, unnest(narrative) AS token,
           unnest(range(len(narrative))) AS pos
    FROM mixed_narratives
)
SELECT platform, locale_code, visitor_id, session_id,
       coalesce(list(v.tour_index ORDER BY pos) FILTER (WHERE v.tour_index IS NOT NULL), []) AS indices,
       CAST(COUNT(*) - COUNT(v.tour_index) AS INTEGER) AS n_dropped
FROM exploded e LEFT JOIN vocabulary v ON v.tour_token = e.token
GROUP BY platform, locale_code, visitor_id, session_id"""

CLEAN_CONTENT_EMBEDDINGS_SQL = f"WITH {CONTENT_CTE} SELECT * FROM content"

VALIDATE_CONTENT_EMBEDDINGS_SQL = f"""WITH {CONTENT_CTE}
SELECT tour_id, computed_at,
       CASE WHEN description_embeddings IS NULL THEN 'null_vector'
            WHEN len(description_embeddings) <> {CONTENT_DIM} THEN 'wrong_dimension'
            ELSE 'null_value' END AS reason
FROM tour_content_embeddings
WHERE description_embeddings IS NULL OR len(description_embeddings) <> {CONTENT_DIM}
   OR list_count(description_embeddings) <> {CONTENT_DIM}
UNION ALL
SELECT tour_id, max(computed_at), 'conflicting_vectors'
FROM latest GROUP BY tour_id HAVING COUNT(DISTINCT description_embeddings) > 1"""

CONTENT_EMBEDDINGS_BY_INDEX_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {VOCABULARY_CTE}, {CONTENT_CTE}
SELECT v.tour_index, c.description_embeddings FROM vocabulary v JOIN content c USING (tour_id)"""

CONTENT_EMBEDDING_MATRIX_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {VOCABULARY_CTE}, {CONTENT_CTE}
SELECT 0 AS item_index, CAST(list_transform(range({CONTENT_DIM}), lambda x: 0.0) AS FLOAT[]) AS embedding
UNION ALL
SELECT v.tour_index, coalesce(c.description_embeddings,
       CAST(list_transform(range({CONTENT_DIM}), lambda x: 0.0) AS FLOAT[]))
FROM vocabulary v LEFT JOIN content c USING (tour_id)"""

CONTENT_EMBEDDING_COVERAGE_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {VOCABULARY_CTE}, {CONTENT_CTE}
SELECT (SELECT COUNT(*) FROM vocabulary) AS vocabulary_size,
       (SELECT COUNT(*) FROM vocabulary JOIN content USING (tour_id)) AS with_vector,
       (SELECT COUNT(*) FROM vocabulary) - (SELECT COUNT(*) FROM vocabulary JOIN content USING (tour_id)) AS without_vector,
       (SELECT COUNT(*) FROM content WHERE tour_id NOT IN (SELECT tour_id FROM vocabulary)) AS unused_vectors,
       (SELECT COUNT(*) FROM tour_content_embeddings
         WHERE description_embeddings IS NULL OR len(description_embeddings) <> {CONTENT_DIM}
            OR list_count(description_embeddings) <> {CONTENT_DIM}) AS unusable_rows"""

SESSION_CONTENT_VECTORS_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {NARRATIVES_CTE}, {CONTENT_CTE},
keyed AS (
    SELECT platform, locale_code, visitor_id, session_id, narrative,
           ROW_NUMBER() OVER () AS rid FROM narratives
),
tokens AS (
    SELECT rid, len(narrative) AS n, CAST(substr(unnest(narrative), 2) AS BIGINT) AS tour_id FROM keyed
),
cells AS (
    SELECT t.rid, t.n, d.dim, SUM(c.description_embeddings[d.dim + 1]) AS s
    FROM tokens t JOIN content c USING (tour_id), range({CONTENT_DIM}) d(dim)
    GROUP BY t.rid, t.n, d.dim
),
sums AS (
    SELECT rid, list(CAST(s AS DOUBLE) / n ORDER BY dim) AS vector FROM cells GROUP BY rid
)
SELECT k.platform, k.locale_code, k.visitor_id, k.session_id,
       coalesce(s.vector, list_transform(range({CONTENT_DIM}), lambda x: CAST(0.0 AS DOUBLE))) AS vector
FROM keyed k LEFT JOIN sums s USING (rid)"""

# The VAE's seven layers with N = V+1; NULL stands for N.
_LAYERS_CTE = """
layer_sizes AS (
    SELECT layer, coalesce(inputs, (SELECT COUNT(*) + 1 FROM vocabulary)) AS inputs,
           coalesce(outputs, (SELECT COUNT(*) + 1 FROM vocabulary)) AS outputs
    FROM (VALUES (1, 768, 300), (2, 300, 1), (3, NULL, 256), (4, 256, 20), (5, 256, 20), (6, 20, 256), (7, 256, NULL))
         t(layer, inputs, outputs)
),
weight_rows AS (SELECT layer, inputs, unnest(range(outputs)) AS "row" FROM layer_sizes)"""

VAE_INIT_WEIGHTS_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {VOCABULARY_CTE}, {_LAYERS_CTE}
SELECT CAST(layer AS INTEGER) AS layer, CAST("row" AS INTEGER) AS "row",
       list_transform(range(inputs),
           lambda j: CAST(((31 * "row" + 17 * j + 7 * layer) % 23) - 11 AS DOUBLE) / (20 * sqrt(inputs))) AS weights,
       CAST(((13 * "row" + 5 * layer) % 11) - 5 AS DOUBLE) / 50 AS bias
FROM weight_rows"""

_PROJECTION_CTE = f"""
matrix AS (
    SELECT 0 AS item_index, CAST(list_transform(range({CONTENT_DIM}), lambda x: 0.0) AS FLOAT[]) AS embedding
    UNION ALL
    SELECT v.tour_index, coalesce(c.description_embeddings,
           CAST(list_transform(range({CONTENT_DIM}), lambda x: 0.0) AS FLOAT[]))
    FROM vocabulary v LEFT JOIN content c USING (tour_id)
),
cells AS (
    SELECT item_index, unnest(range({CONTENT_DIM})) AS j, unnest(embedding) AS e FROM matrix
),
projected AS (
    SELECT c.item_index, o.o,
           SUM(CAST(c.e AS DOUBLE) * (CAST(((31 * o.o + 17 * c.j + 7) % 23) - 11 AS DOUBLE) / (20 * sqrt({CONTENT_DIM}))))
             + CAST(((13 * o.o + 5) % 11) - 5 AS DOUBLE) / 50 AS p
    FROM cells c, range(300) o(o)
    GROUP BY c.item_index, o.o
),
projection AS (
    SELECT CAST(item_index AS INTEGER) AS item_index, list(p ORDER BY o) AS projection,
           SUM(p * CAST(((17 * o + 14) % 23) - 11 AS DOUBLE) / (20 * sqrt(300))) + 0.1 AS score
    FROM projected GROUP BY item_index
)"""

VAE_ITEM_PROJECTION_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {VOCABULARY_CTE}, {CONTENT_CTE}, {_PROJECTION_CTE}
SELECT * FROM projection"""

VAE_ENCODER_INPUT_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {NARRATIVES_CTE}, {VOCABULARY_CTE}, {CONTENT_CTE},
{_PROJECTION_CTE},
visited AS (
    SELECT DISTINCT n.platform, n.locale_code, n.visitor_id, n.session_id, v.tour_index
    FROM (SELECT platform, locale_code, visitor_id, session_id, unnest(narrative) AS token FROM narratives) n
    JOIN vocabulary v ON v.tour_token = n.token
),
slots AS (
    SELECT *, min(tour_index) OVER (PARTITION BY platform, locale_code, visitor_id, session_id) AS first_index
    FROM visited
),
moded AS (
    SELECT s.*, m.content_mode,
           CASE m.content_mode WHEN 'per_item' THEN s.tour_index ELSE s.first_index END AS source_index
    FROM slots s, (VALUES ('first_item'), ('per_item')) m(content_mode)
)
SELECT platform, locale_code, visitor_id, session_id, content_mode,
       list(tour_index ORDER BY tour_index) AS item_indices,
       list(p.score ORDER BY tour_index) AS visited_values,
       (SELECT score FROM projection WHERE item_index = 0) AS other_value
FROM moded JOIN projection p ON p.item_index = moded.source_index
GROUP BY platform, locale_code, visitor_id, session_id, content_mode"""

NARRATIVE_LENGTH_PROFILE_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE},
lengths AS (
    SELECT platform, locale_code, visitor_id, session_id, COUNT(*) AS len
    FROM popular_clicks GROUP BY platform, locale_code, visitor_id, session_id
)
SELECT platform, locale_code, COUNT(*) AS n_sessions, SUM(len) AS n_tokens,
       COUNT(*) FILTER (WHERE len >= {MIN_NARRATIVE}) AS n_long_sessions, MAX(len) AS max_length,
       AVG(len) AS mean_length
FROM lengths GROUP BY platform, locale_code"""


def _weight(t: int, i: str, j: str, inputs: str) -> str:
    """The stand-in weight of layer t, output i, input j, as SQL."""
    return f"(CAST(((31 * {i} + 17 * {j} + {7 * t}) % 23) - 11 AS DOUBLE) / (20 * sqrt({inputs})))"


def _bias(t: int, i: str) -> str:
    return f"(CAST(((13 * {i} + {5 * t}) % 11) - 5 AS DOUBLE) / 50)"


# Each session's full encoder input over all N slots, then the two latent heads,
# the decoder and the loss, written out as joins and sums.
_VAE_FORWARD_CTE = f"""{CLICKS_CTE}, {COUNTS_CTE}, {NARRATIVES_CTE}, {VOCABULARY_CTE}, {CONTENT_CTE},
{_PROJECTION_CTE},
width AS (SELECT COUNT(*) + 1 AS n FROM vocabulary),
visited AS (
    SELECT DISTINCT n.platform, n.locale_code, n.visitor_id, n.session_id, v.tour_index
    FROM (SELECT platform, locale_code, visitor_id, session_id, unnest(narrative) AS token FROM narratives) n
    JOIN vocabulary v ON v.tour_token = n.token
),
slots AS (
    SELECT *, min(tour_index) OVER (PARTITION BY platform, locale_code, visitor_id, session_id) AS first_index
    FROM visited
),
moded AS (
    SELECT s.*, m.content_mode,
           CASE m.content_mode WHEN 'per_item' THEN s.tour_index ELSE s.first_index END AS source_index
    FROM slots s, (VALUES ('first_item'), ('per_item')) m(content_mode)
),
sessions AS (SELECT DISTINCT platform, locale_code, visitor_id, session_id, content_mode FROM moded),
inputs AS (
    SELECT s.*, j.j, coalesce(p.score, (SELECT score FROM projection WHERE item_index = 0)) AS u,
           CASE WHEN m.tour_index IS NULL THEN 0.0 ELSE 1.0 END AS x
    FROM sessions s
    CROSS JOIN (SELECT unnest(range((SELECT n FROM width))) AS j) j
    LEFT JOIN moded m ON m.platform IS NOT DISTINCT FROM s.platform AND m.locale_code IS NOT DISTINCT FROM s.locale_code
         AND m.visitor_id IS NOT DISTINCT FROM s.visitor_id AND m.session_id IS NOT DISTINCT FROM s.session_id
         AND m.content_mode = s.content_mode AND m.tour_index = j.j
    LEFT JOIN projection p ON p.item_index = m.source_index
),
hidden AS (
    SELECT platform, locale_code, visitor_id, session_id, content_mode, h.h,
           greatest(SUM({_weight(3, "h.h", "j", "(SELECT n FROM width)")} * u) + {_bias(3, "h.h")}, 0.0) AS a
    FROM inputs, range(256) h(h)
    GROUP BY platform, locale_code, visitor_id, session_id, content_mode, h.h
),
latent AS (
    SELECT platform, locale_code, visitor_id, session_id, content_mode, k.k,
           SUM({_weight(4, "k.k", "h", "256")} * a) + {_bias(4, "k.k")} AS mu,
           SUM({_weight(5, "k.k", "h", "256")} * a) + {_bias(5, "k.k")} AS lv
    FROM hidden, range(20) k(k)
    GROUP BY platform, locale_code, visitor_id, session_id, content_mode, k.k
),
decoded AS (
    SELECT platform, locale_code, visitor_id, session_id, content_mode, g.g,
           greatest(SUM({_weight(6, "g.g", "k", "20")} * mu) + {_bias(6, "g.g")}, 0.0) AS a
    FROM latent, range(256) g(g)
    GROUP BY platform, locale_code, visitor_id, session_id, content_mode, g.g
),
logits AS (
    SELECT platform, locale_code, visitor_id, session_id, content_mode, o.o AS j,
           1.0 / (1.0 + exp(-(SUM({_weight(7, "o.o", "g", "256")} * a) + {_bias(7, "o.o")}))) AS p
    FROM decoded, (SELECT unnest(range((SELECT n FROM width))) AS o) o
    GROUP BY platform, locale_code, visitor_id, session_id, content_mode, o.o
)"""

VAE_LOSS_SQL = f"""WITH {_VAE_FORWARD_CTE},
bce AS (
    SELECT l.platform, l.locale_code, l.visitor_id, l.session_id, l.content_mode,
           -SUM(i.x * greatest(ln(l.p), -100) + (1 - i.x) * greatest(ln(1 - l.p), -100)) AS bce
    FROM logits l JOIN inputs i
      ON i.platform IS NOT DISTINCT FROM l.platform AND i.locale_code IS NOT DISTINCT FROM l.locale_code
     AND i.visitor_id IS NOT DISTINCT FROM l.visitor_id AND i.session_id IS NOT DISTINCT FROM l.session_id
     AND i.content_mode = l.content_mode AND i.j = l.j
    GROUP BY l.platform, l.locale_code, l.visitor_id, l.session_id, l.content_mode
),
kld AS (
    SELECT platform, locale_code, visitor_id, session_id, content_mode,
           -0.5 * SUM(1 + lv - mu * mu - exp(lv)) AS kld
    FROM latent GROUP BY platform, locale_code, visitor_id, session_id, content_mode
)
SELECT b.platform, b.locale_code, b.visitor_id, b.session_id, b.content_mode, b.bce, k.kld, b.bce + k.kld AS loss
FROM bce b JOIN kld k
  ON k.platform IS NOT DISTINCT FROM b.platform AND k.locale_code IS NOT DISTINCT FROM b.locale_code
 AND k.visitor_id IS NOT DISTINCT FROM b.visitor_id AND k.session_id IS NOT DISTINCT FROM b.session_id
 AND k.content_mode = b.content_mode"""


_PREDICTED_CTE = f"""{_VAE_FORWARD_CTE},
predicted AS (
    SELECT s.platform, s.locale_code, s.visitor_id, s.session_id, s.content_mode,
           CAST(coalesce(list(l.j ORDER BY l.j) FILTER (WHERE round(l.p, 6) >= 0.5), []) AS INTEGER[]) AS predicted_indices
    FROM sessions s LEFT JOIN logits l
      ON l.platform IS NOT DISTINCT FROM s.platform AND l.locale_code IS NOT DISTINCT FROM s.locale_code
     AND l.visitor_id IS NOT DISTINCT FROM s.visitor_id AND l.session_id IS NOT DISTINCT FROM s.session_id
     AND l.content_mode = s.content_mode
    GROUP BY s.platform, s.locale_code, s.visitor_id, s.session_id, s.content_mode
),
actual AS (
    SELECT platform, locale_code, visitor_id, session_id, content_mode,
           CAST(list(tour_index ORDER BY tour_index) AS INTEGER[]) AS actual_indices
    FROM moded GROUP BY platform, locale_code, visitor_id, session_id, content_mode
),
reconstructed AS (
    SELECT p.*, a.actual_indices FROM predicted p JOIN actual a
      ON a.platform IS NOT DISTINCT FROM p.platform AND a.locale_code IS NOT DISTINCT FROM p.locale_code
     AND a.visitor_id IS NOT DISTINCT FROM p.visitor_id AND a.session_id IS NOT DISTINCT FROM p.session_id
     AND a.content_mode = p.content_mode
)"""

VAE_RECONSTRUCT_SQL = f"WITH {_PREDICTED_CTE} SELECT * FROM reconstructed"

VAE_PRECISION_RECALL_SQL = f"""WITH {_PREDICTED_CTE},
sums AS (
    SELECT content_mode, SUM(len(list_intersect(predicted_indices, actual_indices))) AS tp,
           SUM(len(predicted_indices)) AS pred, SUM(len(actual_indices)) AS act
    FROM reconstructed GROUP BY content_mode
)
SELECT m.content_mode, CAST(coalesce(tp, 0) AS BIGINT) AS true_positives, CAST(coalesce(pred, 0) AS BIGINT) AS predicted,
       CAST(coalesce(act, 0) AS BIGINT) AS actual,
       CASE WHEN coalesce(pred, 0) > 0 THEN tp / pred ELSE 0.0 END AS precision,
       CASE WHEN coalesce(act, 0) > 0 THEN tp / act ELSE 0.0 END AS recall
FROM (VALUES ('first_item'), ('per_item')) m(content_mode) LEFT JOIN sums USING (content_mode)"""


VAE_ENCODE_SQL = f"""WITH {_VAE_FORWARD_CTE}
SELECT platform, locale_code, visitor_id, session_id, content_mode,
       list(mu ORDER BY k) AS mu, list(lv ORDER BY k) AS logvar
FROM latent GROUP BY platform, locale_code, visitor_id, session_id, content_mode"""

VAE_TOP_K_RECOMMENDATIONS_SQL = f"""WITH {_VAE_FORWARD_CTE},
ranked AS (
    SELECT platform, locale_code, visitor_id, session_id, j, round(p, 6) AS p,
           ROW_NUMBER() OVER (PARTITION BY platform, locale_code, visitor_id, session_id
                              ORDER BY round(p, 6) DESC, j) AS rank
    FROM logits WHERE content_mode = 'per_item' AND j >= 1
)
SELECT r.platform, r.locale_code, r.visitor_id, r.session_id, CAST(r.rank AS INTEGER) AS rank, v.tour_token, r.p
FROM ranked r JOIN vocabulary v ON v.tour_index = r.j
WHERE r.rank <= 10"""


# All pairs are fine for a statement of the result; the Spark job never forms them.
CONTENT_SIMILAR_TOURS_SQL = f"""WITH {CLICKS_CTE}, {COUNTS_CTE}, {VOCABULARY_CTE}, {CONTENT_CTE},
candidates AS (
    SELECT v.tour_token, v.tour_index, CAST(c.description_embeddings AS DOUBLE[]) AS vec
    FROM vocabulary v JOIN content c USING (tour_id)
    WHERE list_sum(list_transform(CAST(c.description_embeddings AS DOUBLE[]), lambda x: x * x)) > 0
),
pairs AS (
    SELECT a.tour_token, b.tour_token AS neighbour_token, b.tour_index AS neighbour_index,
           list_dot_product(a.vec, b.vec) / (sqrt(list_dot_product(a.vec, a.vec)) * sqrt(list_dot_product(b.vec, b.vec)))
             AS similarity
    FROM candidates a JOIN candidates b ON a.tour_index <> b.tour_index
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY tour_token ORDER BY similarity DESC, neighbour_index) AS rank
    FROM pairs
)
SELECT tour_token, neighbour_token, CAST(rank AS INTEGER) AS rank, similarity FROM ranked WHERE rank <= 10"""

TOURS_VIEWED_TOGETHER_SQL = f"""WITH {CLICKS_CTE},
visits AS (SELECT DISTINCT platform, locale_code, visitor_id, session_id, tour_id FROM clicks WHERE session_id IS NOT NULL),
pairs AS (
    SELECT a.tour_id, b.tour_id AS neighbour_id, COUNT(*) AS n_sessions
    FROM visits a JOIN visits b ON a.session_id = b.session_id AND a.tour_id <> b.tour_id
        AND a.platform IS NOT DISTINCT FROM b.platform AND a.locale_code IS NOT DISTINCT FROM b.locale_code
        AND a.visitor_id IS NOT DISTINCT FROM b.visitor_id
    GROUP BY ALL
)
SELECT tour_id, CAST(ROW_NUMBER() OVER best AS INTEGER) AS rank, neighbour_id, n_sessions FROM pairs
WINDOW best AS (PARTITION BY tour_id ORDER BY n_sessions DESC, neighbour_id) QUALIFY ROW_NUMBER() OVER best <= 10"""


def carry_over_vae_weights_sql(min_visitors: int = MIN_VISITORS) -> str:
    """Every weight by the formula, at the places where the tour's slot was in March if it had one."""
    def vocabulary(dates: str) -> str:
        return f"""SELECT tour_id, ROW_NUMBER() OVER (ORDER BY tour_id) AS slot FROM clicks WHERE {dates}
    GROUP BY tour_id HAVING COUNT(DISTINCT visitor_id) >= {min_visitors}"""

    return f"""WITH {CLICKS_CTE},
march AS ({vocabulary("\"date\" <= DATE '2024-03-31'")}),
april AS ({vocabulary("\"date\" >= DATE '2024-04-01'")}),
slots AS (
    SELECT 0 AS slot, 0 AS old_slot
    UNION ALL SELECT april.slot, march.slot FROM april LEFT JOIN march USING (tour_id)
),
unchanged(layer, inputs, outputs) AS (VALUES (1, 768, 300), (2, 300, 1), (4, 256, 20), (5, 256, 20), (6, 20, 256)),
outputs AS (SELECT layer, inputs, unnest(range(outputs)) AS i FROM unchanged),
cells AS (
    SELECT layer, i AS output, j AS input, i, j, inputs FROM (SELECT *, unnest(range(inputs)) AS j FROM outputs)
    UNION ALL SELECT 3, i, slot, i, coalesce(old_slot, slot),
        1 + CASE WHEN old_slot IS NULL THEN (SELECT COUNT(*) FROM april) ELSE (SELECT COUNT(*) FROM march) END
    FROM slots, range(256) t(i)
    UNION ALL SELECT 7, slot, j, coalesce(old_slot, slot), j, 256 FROM slots, range(256) t(j)
)
SELECT CAST(layer AS INTEGER) AS layer, CAST(output AS INTEGER) AS "row",
       list(((31 * i + 17 * j + 7 * layer) % 23 - 11) / (20 * sqrt(inputs)) ORDER BY input) AS weights,
       ((13 * any_value(i) + 5 * layer) % 11 - 5) / 50.0::DOUBLE AS bias
FROM cells GROUP BY layer, output"""


CARRY_OVER_VAE_WEIGHTS_SQL = carry_over_vae_weights_sql()
