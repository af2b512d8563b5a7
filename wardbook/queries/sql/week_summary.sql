-- The record count of 2022-12-02 against the week before, with the change as text.
SELECT *, printf('%.2f%%', percent_change) AS percent_change_text
FROM {{records_per_week}}
WHERE collection_week = DATE '2022-12-02'
