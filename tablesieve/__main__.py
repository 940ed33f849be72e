from tablesieve.cli import main

main()
