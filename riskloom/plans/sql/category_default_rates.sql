-- uses: category_rates
SELECT * FROM category_rates
