-- The months of the year in Turkish, by number.
SELECT generate_subscripts(names, 1) AS month_of_year, unnest(names) AS month_name
FROM (SELECT string_split('Ocak Şubat Mart Nisan Mayıs Haziran Temmuz Ağustos Eylül Ekim Kasım Aralık', ' ') AS names)
