SELECT specific_name, routine_name, routine_type, definition FROM {{catalog_routines}}
WHERE contains(definition, 'DROP TRIGGER')
  AND (routine_type = 'PROCEDURE' OR routine_type = 'FUNCTION' AND returns_set = 'f')
