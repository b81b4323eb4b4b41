from tidysheets.cli import main

main()
