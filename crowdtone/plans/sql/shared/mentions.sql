-- The items that name an entity.
-- uses: entity_items
SELECT * FROM entity_items WHERE entity_name IS NOT NULL AND entity_type IS NOT NULL
