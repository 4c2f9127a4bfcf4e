-- uses: book
SELECT * FROM book
