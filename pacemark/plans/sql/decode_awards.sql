SELECT * FROM {{awards_changelog}}
