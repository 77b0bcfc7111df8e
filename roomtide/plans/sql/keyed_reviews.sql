-- Each review once, with its trimmed, lower-cased text.
SELECT DISTINCT *, lower(trim(coalesce(text, ''), ' ' || chr(9) || chr(13) || chr(10))) AS plain_text
FROM reviews
