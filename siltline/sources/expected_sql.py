"""Expected results of the file queries, written in DuckDB SQL over the dataset's tables."""

FILES = """(
    SELECT *, string_split(file_path, '/')[-1] AS file_name,
           array_to_string(string_split(file_path, '/')[:-2], '/') AS folder_path,
           octet_length(file_bytes) AS size_bytes
    FROM lake_files
)"""

FILE_SELECTION_STATUSES = f"""
    SELECT search_name, file_name, size_bytes,
           CASE WHEN NOT starts_with(lower(file_name), prefix) THEN 'other_prefix'
                WHEN string_split(lower(file_name), '.')[-1] <> ending THEN 'other_extension'
                ELSE 'selected' END AS verdict
    FROM {FILES}
    JOIN (VALUES ('customers', 'raw/shop/unprocessed', 'shop.customer_', 'parquet'),
                 ('scores', 'raw/scores/unprocessed', 'scores_', 'csv'),
                 ('labels', 'raw/visit_labels/unprocessed', '', 'csv')
         ) searches(search_name, folder_path, prefix, ending) USING (folder_path)
"""

NEWEST_FILES = f"""
    SELECT folder_path,
           row_number() OVER (PARTITION BY folder_path ORDER BY modified_at DESC, file_name)::INT
               AS list_no,
           file_name, modified_at, size_bytes
    FROM {FILES}
    WHERE contains(string_split(folder_path, '/')[-1], 'unprocessed')
    QUALIFY list_no <= 1000
"""

FILE_DATES = f"""
    SELECT file_path, file_name,
           CASE WHEN len(pieces) = 1 THEN ''
                ELSE coalesce([p FOR p IN pieces IF length(p) >= 7 AND starts_with(p, '20')][1], '')
           END AS file_date
    FROM (SELECT *, regexp_split_to_array(replace(file_name, ' ', ''), '[-._]') AS pieces
          FROM {FILES})
"""
