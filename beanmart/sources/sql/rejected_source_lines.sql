SELECT file_kind, file_name, line_id, line_text, if(header_ok, fault, 'needed column missing') AS reason
FROM file_lines
WHERE fault IS NOT NULL OR NOT header_ok
