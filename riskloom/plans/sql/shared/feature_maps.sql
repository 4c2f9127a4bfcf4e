-- The model features of each row as text, by name.
-- uses: engineered($input)
SELECT original, map(list_value(UNPACK(alias(COLUMNS(* EXCLUDE (original))))),
    list_value(UNPACK(COLUMNS(* EXCLUDE (original))::VARCHAR))) AS features
FROM engineered_$input
