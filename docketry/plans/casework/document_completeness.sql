WITH listed AS (
    SELECT c.id AS case_id, r.reply_id,
           [doc FOR doc IN coalesce(r.docs, []) IF doc.status = 'Processed'] AS entries,
           [doc.file_name FOR doc IN entries] AS file_names
    FROM (${flagged_cases}) c
    LEFT JOIN (
        SELECT DISTINCT ON (case_id) *
        FROM document_replies
        WHERE error_text IS NULL
        ORDER BY fetched_at DESC, reply_id DESC
    ) r ON r.case_id = c.id
    WHERE c.is_open
)
SELECT case_id, reply_id,
       [
           kind FOR kind IN
           ['Application Form', 'Proof of Identity', 'Supporting Statement', 'Income Verification']
           IF NOT list_contains(file_names, kind || '.pdf')
       ] AS missing,
       len(entries)::INTEGER AS doc_count,
       coalesce(list_sum([doc.page_count FOR doc IN entries]), 0)::BIGINT AS page_total
FROM listed
