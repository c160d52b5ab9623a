-- Each log row with its typed images as the structs `old` and `new`.
SELECT log.*, old, new
FROM {{keyed_log}} AS log
LEFT JOIN {{typed_images}} AS old ON old.id = log.id AND old.image = 'before'
LEFT JOIN {{typed_images}} AS new ON new.id = log.id AND new.image = 'after'
