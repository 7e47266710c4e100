-- Rule-based scores of logged answers; values count from low_value to high_value.
WITH a AS (SELECT *, unnest(list_distinct(answers)) AS a FROM eval_question),
s AS (SELECT a.run_id AS run_id, a.run_id::VARCHAR AS config, question_id, NOT out_of_scope AS scope,
             coalesce(a.tool_name = expected_tool, false) AS tool, coalesce(a.tool_status = 'SUCCESS', false) AS ran,
             low_value IS NULL OR coalesce(a.answer_value BETWEEN low_value AND high_value, false) AS val,
             len(list_filter(coalesce(forbidden, []), lambda w: contains(lower(coalesce(a.answer_text, '')), lower(w)))) > 0 AS bad,
             coalesce(a.refused, false) AS refused FROM a)
SELECT run_id, config, question_id, CASE WHEN scope THEN tool END AS tool_selection_ok, CASE WHEN scope THEN ran END AS tool_execution_ok,
       CASE WHEN scope THEN val END AS value_in_tolerance, bad AS forbidden_content,
       CASE WHEN scope THEN NOT refused AND tool AND ran AND val AND NOT bad ELSE refused END AS correct,
       scope AND NOT ran AND NOT refused AS error FROM s
